"""Data profiles of the deduplicated table ``px``: the tables behind the charts.

Each profile is one aggregation pass. The correlation matrix computes every
pairwise co-moment in a single ``agg`` instead of one job per pair, and the
histogram gets its per-class range from a two-row aggregate.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmonitor import config
from txmonitor.functions.columns import count_where
from txmonitor.operators.cleaning import PX_CTE
from txmonitor.operators.features import numeric_feature_columns

HISTOGRAM_BINS = {0: 60, 1: 30}


def class_distribution(px: DataFrame) -> DataFrame:
    """Rows per non-NULL fraud label."""
    return (
        px.filter(F.col("isFraud").isNotNull())
        .groupBy("isFraud")
        .agg(F.count(F.lit(1)).alias("txn_count"))
        .orderBy("isFraud")
    )


def type_distribution(px: DataFrame) -> DataFrame:
    """All and fraud-labelled rows per raw (unnormalised) type, busiest first."""
    return (
        px.filter(F.col("type").isNotNull())
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("txn_count"), count_where(F.col("isFraud") == 1).alias("fraud_count"))
        .orderBy(F.desc("txn_count"), F.asc("type"))
    )


def ranked_fraud_rate(px: DataFrame) -> DataFrame:
    """Fraud percentage per raw type over labelled rows, highest first."""
    return (
        px.filter(F.col("type").isNotNull() & F.col("isFraud").isNotNull())
        .groupBy("type")
        .agg((F.avg("isFraud") * F.lit(100.0)).alias("fraud_rate"))
        .orderBy(F.desc("fraud_rate"), F.asc("type"))
    )


def amount_histogram(px: DataFrame, bins: dict[int, int] = HISTOGRAM_BINS) -> DataFrame:
    """Density histogram of ln(1 + amount) per fraud class, empty bins included.

    Each class has its own equal-width bins over its own [min, max]; the last
    bin includes the maximum and a zero range is widened by 0.5 each way.
    """
    x = F.log(F.lit(1) + F.col("amount")).cast("double")
    values = px.filter(F.col("isFraud").isin(*bins) & (F.col("amount") > -1)).select("isFraud", x.alias("x"))
    b = F.lit(None).cast("int")
    for cls, n in bins.items():
        b = F.when(F.col("isFraud") == cls, F.lit(n)).otherwise(b)
    stats = (
        values.filter(F.col("x").isNotNull())
        .groupBy("isFraud")
        .agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"))
        .withColumn("b", b)
        .withColumn("_flat", F.col("hi") == F.col("lo"))
        .withColumn("lo", F.when(F.col("_flat"), F.col("lo") - 0.5).otherwise(F.col("lo")))
        .withColumn("hi", F.when(F.col("_flat"), F.col("hi") + 0.5).otherwise(F.col("hi")))
        .withColumn("w", (F.col("hi") - F.col("lo")) / F.col("b"))
    )
    binned = values.join(F.broadcast(stats), "isFraud").select(
        "isFraud", (F.least(F.floor((F.col("x") - F.col("lo")) / F.col("w")), F.col("b") - 1) + 1).cast("int").alias("bin")
    )
    counts = binned.groupBy("isFraud", "bin").agg(F.count(F.lit(1)).alias("row_count"))
    grid = stats.select("isFraud", "n", "lo", "w", F.explode(F.sequence(F.lit(1), F.col("b"))).alias("bin"))
    return (
        grid.join(counts, ["isFraud", "bin"], "left")
        .select(
            "isFraud",
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_start"),
            (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_end"),
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
            (F.coalesce("row_count", F.lit(0)) / (F.col("n") * F.col("w"))).alias("density"),
        )
        .orderBy("isFraud", "bin")
    )


def correlation_matrix(px: DataFrame, cutoff: float | None) -> DataFrame:
    """Pearson correlation of every ordered pair of the numeric features and the label.

    Pairwise-complete: each pair uses the rows where both are non-NULL. NULL when
    fewer than two such rows or either side is constant over them. ``cutoff`` is
    the high-amount cut-off behind the ``highAmount`` flag.

    Rows are grouped by their NULL pattern (which of the 14 values are
    missing). One aggregation computes, per pattern, the row count and the
    first and second moments of the values centred on their overall means, with
    NULLs as 0. A pair's pairwise-complete moments are the sums over the
    patterns where both values are present, so a single pass over the data
    serves all 196 pairs, and only the small per-pattern table (at most 2^14
    rows, in practice a handful) reaches the driver.
    """
    names = list(config.NUMERIC_FEATURES) + ["isFraud"]
    k = len(names)
    cols = numeric_feature_columns(cutoff)
    base = px.select(*[cols[n].cast("double").alias(n) for n in config.NUMERIC_FEATURES], F.col("isFraud").cast("double"))
    base = base.select(*[F.when(~F.isnan(n), F.col(n)).alias(n) for n in names])
    means = base.agg(*[F.avg(n).alias(n) for n in names]).first()
    centred = [F.coalesce(F.col(n) - F.lit(means[n] or 0.0), F.lit(0.0)) for n in names]
    pattern = sum((F.col(n).isNull().cast("int") * (1 << i) for i, n in enumerate(names)), F.lit(0))
    sums = [F.count(F.lit(1)).alias("n")]
    sums += [F.sum(centred[i]).alias(f"s{i}") for i in range(k)]
    sums += [F.sum(centred[i] * centred[j]).alias(f"p{i}_{j}") for i in range(k) for j in range(i, k)]
    patterns = base.groupBy(pattern.alias("pattern")).agg(*sums).collect()

    n = np.zeros((k, k))
    s_a = np.zeros((k, k))
    ss = np.zeros((k, k))
    pp = np.zeros((k, k))
    for row in patterns:
        present = np.array([not (row["pattern"] >> i) & 1 for i in range(k)])
        both = np.outer(present, present)
        s = np.array([row[f"s{i}"] for i in range(k)])
        p = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                p[i, j] = p[j, i] = row[f"p{i}_{j}"]
        sq = np.diag(p)
        n += both * row["n"]
        s_a += both * s[:, None]
        ss += both * sq[:, None]
        pp += both * p
    rows = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            m = n[i, j]
            corr = None
            if m >= 2:
                sxx = ss[i, j] - s_a[i, j] ** 2 / m
                syy = ss[j, i] - s_a[j, i] ** 2 / m
                sxy = pp[i, j] - s_a[i, j] * s_a[j, i] / m
                if sxx > 1e-12 * max(ss[i, j], 1e-300) and syy > 1e-12 * max(ss[j, i], 1e-300):
                    corr = float(sxy / math.sqrt(sxx * syy))
                    corr = max(-1.0, min(1.0, corr))
            rows.append((a, b, corr))
    return px.sparkSession.createDataFrame(rows, "feature_a string, feature_b string, correlation double")


# Reference SQL (DuckDB dialect) over the raw ``payments`` view.
CLASS_DISTRIBUTION_SQL = (
    PX_CTE + "SELECT isFraud, count(*) AS txn_count FROM px WHERE isFraud IS NOT NULL GROUP BY isFraud ORDER BY isFraud"
)
TYPE_DISTRIBUTION_SQL = (
    PX_CTE
    + """SELECT type, count(*) AS txn_count, count(*) FILTER (WHERE isFraud = 1) AS fraud_count
FROM px WHERE type IS NOT NULL GROUP BY type ORDER BY txn_count DESC, type"""
)
RANKED_FRAUD_RATE_SQL = (
    PX_CTE
    + """SELECT type, avg(isFraud) * 100.0 AS fraud_rate FROM px
WHERE type IS NOT NULL AND isFraud IS NOT NULL GROUP BY type ORDER BY fraud_rate DESC, type"""
)
AMOUNT_HISTOGRAM_SQL = (
    PX_CTE
    + """, v AS (SELECT isFraud, ln(CAST(1 + amount AS DOUBLE)) AS x FROM px WHERE isFraud IN (0, 1) AND amount > -1),
s0 AS (SELECT isFraud, count(x) AS n, min(x) AS lo0, max(x) AS hi0, CASE isFraud WHEN 0 THEN 60 ELSE 30 END AS b
       FROM v WHERE x IS NOT NULL GROUP BY isFraud),
s AS (SELECT isFraud, n, b,
             CASE WHEN hi0 = lo0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN hi0 = lo0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM s0),
w AS (SELECT *, (hi - lo) / b AS w FROM s),
binned AS (SELECT v.isFraud, CAST(least(floor((v.x - w.lo) / w.w), w.b - 1) + 1 AS INTEGER) AS bin
           FROM v JOIN w USING (isFraud) WHERE v.x IS NOT NULL),
c AS (SELECT isFraud, bin, count(*) AS row_count FROM binned GROUP BY isFraud, bin),
g AS (SELECT isFraud, n, lo, w, CAST(unnest(range(1, b + 1)) AS INTEGER) AS bin FROM w)
SELECT g.isFraud, g.bin, g.lo + (g.bin - 1) * g.w AS bin_start, g.lo + g.bin * g.w AS bin_end,
       CAST(coalesce(c.row_count, 0) AS BIGINT) AS row_count,
       coalesce(c.row_count, 0) / (g.n * g.w) AS density
FROM g LEFT JOIN c USING (isFraud, bin) ORDER BY g.isFraud, g.bin"""
)


def _correlation_sql() -> str:
    names = list(config.NUMERIC_FEATURES) + ["isFraud"]
    feats = """
    CAST(amount AS DOUBLE) AS amount, CAST(oldbalanceOrg AS DOUBLE) AS oldbalanceOrg,
    CAST(newbalanceOrig AS DOUBLE) AS newbalanceOrig, CAST(oldbalanceDest AS DOUBLE) AS oldbalanceDest,
    CAST(newbalanceDest AS DOUBLE) AS newbalanceDest,
    CAST(newbalanceOrig + amount - oldbalanceOrg AS DOUBLE) AS errorBalanceOrig,
    CAST(oldbalanceDest + amount - newbalanceDest AS DOUBLE) AS errorBalanceDest,
    CASE WHEN oldbalanceOrg > 0 AND newbalanceOrig = 0 THEN 1.0 ELSE 0.0 END AS origZeroedOut,
    CASE WHEN oldbalanceDest = 0 THEN 1.0 ELSE 0.0 END AS destWasEmpty,
    CASE WHEN oldbalanceOrg + 1 = 0 THEN NULL ELSE CAST(amount AS DOUBLE) / CAST(oldbalanceOrg + 1 AS DOUBLE) END AS amtToOrigBal,
    CASE WHEN nameDest LIKE 'M%' THEN 1.0 ELSE 0.0 END AS isMerchantDest,
    CAST(((step % 24) + 24) % 24 AS DOUBLE) AS hour,
    CASE WHEN CAST(amount AS DOUBLE) > (SELECT c FROM cut) THEN 1.0 ELSE 0.0 END AS highAmount,
    CAST(isFraud AS DOUBLE) AS isFraud"""
    parts = []
    for a in names:
        for b in names:
            parts.append(
                f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
                f"CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 "
                f"THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END AS correlation FROM f"
            )
    return (
        PX_CTE
        + ", cut AS (SELECT quantile_cont(CAST(amount AS DOUBLE), 0.99) AS c FROM px),\n"
        + f"f AS (SELECT {feats} FROM px)\n"
        + "\nUNION ALL\n".join(parts)
    )


CORRELATION_MATRIX_SQL = _correlation_sql()


def fraud_trend(px: DataFrame) -> DataFrame:
    """Frauds per day with payments, in day order; payments without a step are left out."""
    days = px.filter(F.col("step").isNotNull()).groupBy(F.expr("CAST(step div 24 AS INT)").alias("day"))
    return days.agg(F.coalesce(F.sum("isFraud"), F.lit(0)).cast("bigint").alias("fraud_count")).orderBy("day")
