"""Relations between accounts, counted per week from small stored summaries, and peers among senders."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txmonitor.functions.columns import step_week

SUMMARY_ENTRIES = 16  # as a power of two: estimates of a summary are about 0.4% off


def week_summaries(payments: DataFrame) -> DataFrame:
    """``week, summary``: a theta sketch of the sender-receiver pairs that paid in each week."""
    known = payments.filter(F.col("step").isNotNull() & F.col("nameOrig").isNotNull() & F.col("nameDest").isNotNull())
    pair = F.xxhash64("nameOrig", "nameDest")
    return known.groupBy(step_week().alias("week")).agg(F.theta_sketch_agg(pair, SUMMARY_ENTRIES).alias("summary"))


def merge_summaries(stored: DataFrame, new: DataFrame) -> DataFrame:
    """One summary for each week of either table; what both have counts once."""
    return stored.unionByName(new).groupBy("week").agg(F.theta_union_agg("summary", SUMMARY_ENTRIES).alias("summary"))


def new_counterparties(summaries: DataFrame) -> DataFrame:
    """Per week the number of sender-receiver relations, and of those that no earlier week has.

    There is one row for each week, so comparing each week with all earlier ones stays small.
    """
    earlier = summaries.select(F.col("week").alias("before"), F.col("summary").alias("seen"))
    joined = summaries.join(F.broadcast(earlier), F.col("before") < F.col("week"), "left").groupBy("week").agg(
        F.first("summary").alias("summary"), F.theta_union_agg("seen", SUMMARY_ENTRIES).alias("seen")
    )
    relations = F.theta_sketch_estimate("summary")
    fresh = F.theta_sketch_estimate(F.theta_difference("summary", "seen"))
    return joined.select("week", relations.alias("relations"), F.least(relations, fresh).alias("new_relations"))


PROFILE = ("payments", "avg_amount", "risky_share", "receivers")


def sender_profiles(tx: DataFrame) -> DataFrame:
    """How each sender pays: number of payments, mean amount, share of risky types, number of receivers."""
    senders = tx.filter(F.col("nameOrig").isNotNull())
    # Two steps, so that a busy sender's receivers are counted by many tasks.
    pairs = senders.groupBy("nameOrig", "nameDest").agg(
        F.count("*").alias("n"), F.sum("amount").alias("total"), F.count("amount").alias("amounts"), F.sum("suspicious_type_flag").alias("risky")
    )
    return pairs.groupBy("nameOrig").agg(
        F.sum("n").alias("payments"),
        F.coalesce(F.sum("total").cast("double") / F.nullif(F.sum("amounts"), F.lit(0)), F.lit(0.0)).alias("avg_amount"),
        (F.sum("risky") / F.sum("n")).alias("risky_share"),
        F.count("nameDest").alias("receivers"),
    )


def peer_outliers(profiles: DataFrame, groups: int = 8, seed: int = 42) -> DataFrame:
    """Peer group of every sender and its distance to the centre of that group.

    Groups are found by k-means over the standardised profiles, with counts and amounts as logarithms. A centre is
    the mean of its members. Columns: those of :func:`sender_profiles`, peer_group, distance.

    Senders with equal profiles count as one point with their number as weight.
    """
    measured = profiles.withColumns({f"x{i}": F.log1p(F.col(c)) if c != "risky_share" else F.col(c) for i, c in enumerate(PROFILE)})
    values = [f"x{i}" for i in range(len(PROFILE))]
    stats = measured.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in values for f in (F.avg, F.stddev_pop))).first().asDict()
    scaled = F.array(*((F.col(c) - F.lit(stats[f"avg_{c}"])) / F.lit(stats[f"stddev_pop_{c}"] or 1.0) for c in values))
    points = measured.withColumn("point", scaled).select(*profiles.columns, "point")
    distinct = points.groupBy("point").agg(F.count("*").cast("double").alias("weight")).persist()
    if distinct.count() <= groups:  # each profile is a group of its own
        numbered = distinct.select("point", (F.row_number().over(Window.orderBy("point")) - 1).alias("peer_group"))
        grouped = points.join(F.broadcast(numbered), "point")
    else:
        settings = KMeans(k=groups, seed=seed, weightCol="weight", maxIter=100, tol=1e-6, initSteps=5, predictionCol="peer_group")
        model = settings.fit(distinct.select(array_to_vector("point").alias("features"), "weight"))
        distinct.unpersist()
        grouped = model.transform(points.withColumn("features", array_to_vector("point"))).drop("features")
    means = grouped.groupBy("peer_group").agg(F.array(*(F.avg(F.get("point", F.lit(i))) for i in range(len(values)))).alias("centre"))
    squares = F.zip_with("point", "centre", lambda x, y: (x - y) * (x - y))
    return grouped.join(F.broadcast(means), "peer_group").select(
        *profiles.columns, "peer_group", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)).alias("distance")
    )
