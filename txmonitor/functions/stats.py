"""Distributed order statistics that Spark has no scalable built-in for.

- ``exact_quantile``: the linearly interpolated quantile of a column, exact.
  Spark's ``percentile`` is exact but merges every distinct value into one
  aggregation buffer in one task; here each pass only builds a histogram of
  at most ``bins`` buckets, narrowing the value range until the target rank is
  pinned down, so driver and task memory stay bounded whatever the row count.
- ``running_totals``: inclusive running sums along a global order. An
  unpartitioned window would put every row in one task. Rows are instead cut
  into ordered range buckets (from approximate quantiles), each bucket's total
  is computed, the small table of totals gives per-bucket offsets, and a
  window partitioned by bucket finishes the sums.
- ``positions``: 1-based dense row positions along a unique ordering column,
  the same technique with a count per row.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COLLECT_LIMIT = 50_000
SKETCH_SIZE = 16_384  # ranks read from a sketch of this size are off by about 0.0004 of the rows
SKETCH_GROUPS = 256  # sketches that meet in the last merge, however many input partitions there are


def sketched_quantiles(df: DataFrame, column: str, ranks: list[float]) -> list[float]:
    """Values of ``column`` at about the given ranks (shares of its rows); empty when it has no values.

    Input partitions are sketched first, their sketches are merged in ``SKETCH_GROUPS`` groups, and only the
    groups' sketches reach the last task.
    """
    values = df.select(F.col(column).cast("double").alias("v"), F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)).alias("g"))
    groups = values.filter(F.col("v").isNotNull() & ~F.isnan("v")).groupBy("g").agg(F.kll_sketch_agg_double("v", SKETCH_SIZE).alias("s"))
    merged = groups.agg(F.count(F.lit(1)).alias("n"), F.kll_merge_agg_double("s", SKETCH_SIZE).alias("s"))
    found = merged.filter("n > 0").select(F.kll_sketch_get_quantile_double("s", F.array(*[F.lit(float(r)) for r in ranks]))).first()
    return list(found[0]) if found else []


def _kth_smallest(values: DataFrame, k: int, lo: float, hi: float, below: int, bins: int) -> float:
    """Value of 0-based rank ``k`` among ``values`` (column ``v``, no NULLs).

    ``below`` rows are known to lie under ``lo``; all rows of rank ``k`` lie in
    [lo, hi]. Each round either collects the few rows left in the range or
    splits it into ``bins`` equal-width buckets and keeps the one holding rank k.
    """
    while True:
        in_range = values.filter((F.col("v") >= lo) & (F.col("v") <= hi))
        if lo == hi:
            return lo
        stats = in_range.agg(F.count(F.lit(1)).alias("n")).first()
        if stats["n"] <= COLLECT_LIMIT:
            ordered = sorted(r["v"] for r in in_range.select("v").collect())
            return ordered[k - below]
        width = (hi - lo) / bins
        bucket = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
        hist = (
            in_range.groupBy(bucket.alias("b"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
            .orderBy("b")
            .collect()
        )
        for row in hist:
            if below + row["n"] > k:
                lo, hi = row["lo"], row["hi"]
                break
            below += row["n"]


def exact_quantile(df: DataFrame, column: str, q: float, bins: int = 4096) -> float | None:
    """Exact quantile ``q`` of the non-NULL values of ``column``, as a double.

    Linear interpolation between the values at 0-based ranks floor(h) and
    floor(h) + 1, with h = q * (n - 1), repeated values counting each time.
    Returns None when there are no values.
    """
    values = df.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n = stats["n"]
    if not n:
        return None
    h = q * (n - 1)
    k0 = int(math.floor(h))
    if n <= COLLECT_LIMIT:
        ordered = sorted(r["v"] for r in values.collect())
        v0, v1 = ordered[k0], ordered[min(k0 + 1, n - 1)]
        return float(v0 + (h - k0) * (v1 - v0))
    # A sketch brackets the target rank.
    lo, hi = sketched_quantiles(values, "v", [max(0.0, q - 0.001), min(1.0, q + 0.001)])
    window = values.agg(
        F.count(F.when(F.col("v") < lo, 1)).alias("below"),
        F.count(F.when((F.col("v") >= lo) & (F.col("v") <= hi), 1)).alias("inside"),
    ).first()
    below, inside = window["below"], window["inside"]
    if below <= k0 and k0 + 1 < below + inside and inside <= COLLECT_LIMIT:
        ordered = sorted(
            r["v"] for r in values.filter((F.col("v") >= lo) & (F.col("v") <= hi)).collect()
        )
        v0, v1 = ordered[k0 - below], ordered[k0 + 1 - below]
        return float(v0 + (h - k0) * (v1 - v0))
    if not below <= k0 < below + inside:
        lo, hi, below = stats["lo"], stats["hi"], 0
    v0 = _kth_smallest(values, k0, lo, hi, below, bins)
    if k0 + 1 >= n or h == k0:
        return float(v0)
    nxt = values.agg(
        F.count(F.when(F.col("v") <= v0, 1)).alias("le"), F.min(F.when(F.col("v") > v0, F.col("v"))).alias("next")
    ).first()
    v1 = v0 if nxt["le"] > k0 + 1 else nxt["next"]
    return float(v0 + (h - k0) * (v1 - v0))


def approx_quantile(df: DataFrame, column: str, q: float) -> float | None:
    """One of the column's values whose rank is within 0.001 of the rows from ``q``, from one pass."""
    found = sketched_quantiles(df, column, [q])
    return found[0] if found else None


def _range_buckets(df: DataFrame, order_col: str, rows_per_bucket: int, max_buckets: int = 100_000):
    """Assign ordered range buckets (column ``_bucket``) from approximate quantiles."""
    n = df.count()
    buckets = int(min(max_buckets, max(1, math.ceil(n / rows_per_bucket))))
    if buckets <= 1:
        return df.withColumn("_bucket", F.lit(0.0)), 1
    probs = [i / buckets for i in range(1, buckets)]
    splits = [-math.inf] + sorted(set(sketched_quantiles(df, order_col, probs))) + [math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_order_value", outputCol="_bucket")
    tagged = bucketizer.transform(df.withColumn("_order_value", F.col(order_col).cast("double"))).drop("_order_value")
    return tagged, len(splits) - 1


def running_totals(
    df: DataFrame,
    order_col: str,
    value_cols: list[str],
    descending: bool = False,
    rows_per_bucket: int = 2_000_000,
) -> DataFrame:
    """Add ``<col>_cum``: inclusive running sums of ``value_cols`` along ``order_col``.

    ``order_col`` must be unique and non-NULL (group first if it is not).
    """
    tagged, buckets = _range_buckets(df, order_col, rows_per_bucket)
    order = F.desc(order_col) if descending else F.asc(order_col)
    if buckets == 1:
        # At most rows_per_bucket rows: one ordered window needs no offsets.
        w = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = tagged
        for c in value_cols:
            out = out.withColumn(f"{c}_cum", F.sum(c).over(w))
        return out.drop("_bucket")
    totals = tagged.groupBy("_bucket").agg(*[F.sum(c).alias(c) for c in value_cols]).collect()
    totals = sorted(totals, key=lambda r: r["_bucket"], reverse=descending)
    offsets, running = [], {c: 0 for c in value_cols}
    for row in totals:
        offsets.append((float(row["_bucket"]), *[running[c] for c in value_cols]))
        for c in value_cols:
            running[c] += row[c] or 0
    spark = df.sparkSession
    offset_df = spark.createDataFrame(
        offsets, ["_bucket"] + [f"_off_{c}" for c in value_cols]
    ) if offsets else spark.createDataFrame([], "_bucket double, " + ", ".join(f"_off_{c} bigint" for c in value_cols))
    w = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = tagged.join(F.broadcast(offset_df), "_bucket")
    for c in value_cols:
        out = out.withColumn(f"{c}_cum", F.sum(c).over(w) + F.col(f"_off_{c}"))
    return out.drop("_bucket", *[f"_off_{c}" for c in value_cols])


def positions(df: DataFrame, order_col: str, name: str = "position", rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Add ``name``: the 1-based position of each row along unique ``order_col``."""
    counted = running_totals(df.withColumn("_one", F.lit(1).cast("long")), order_col, ["_one"], False, rows_per_bucket)
    return counted.withColumnRenamed("_one_cum", name).drop("_one")
