"""Reusable column expressions.

Everything here builds a ``Column`` from built-in Spark SQL functions, so the
expressions run inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txmonitor import config


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_type(c: str | Column = "type") -> Column:
    """Upper-case, then strip leading and trailing ASCII spaces only.

    Tabs and no-break spaces are kept, so such values stay outside the known
    codes and show up in the type audit.
    """
    return F.trim(F.upper(col(c)))


def step_day(c: str = "step") -> Column:
    """Zero-based day of an hourly step: step div 24 (NULL stays NULL)."""
    return F.expr(f"CAST(`{c}` div {config.HOURS_PER_DAY} AS INT)")


def step_week(c: str = "step") -> Column:
    """Week of an hourly step, days 0 to 6 being week 1 (NULL stays NULL)."""
    return F.expr(f"CAST((`{c}` div {config.HOURS_PER_DAY}) div 7 + 1 AS INT)")


def step_hour(c: str | Column = "step") -> Column:
    """Hour of day of an hourly step: step mod 24, never negative."""
    return F.pmod(col(c), F.lit(config.HOURS_PER_DAY)).cast("int")


def flag(condition: Column) -> Column:
    """1 where ``condition`` holds, else 0; a NULL comparison gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")


def round_half_even(c: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals, halves to even, in double arithmetic.

    Computed as rint(x * 10^d) / 10^d so it matches NumPy and pandas rounding of
    already-scaled values bit for bit.
    """
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_half_up(c: Column, digits: int) -> Column:
    """SQL rounding of a double, halves away from zero."""
    return F.round(c, digits)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.when(denominator == 0, F.lit(None).cast("double")).otherwise(
        numerator.cast("double") / denominator.cast("double")
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """A ratio that is 0 on a zero denominator, as in classification metrics."""
    return F.coalesce(safe_divide(numerator, denominator), F.lit(0.0))


def count_where(condition: Column) -> Column:
    """Number of rows where ``condition`` is true (NULL counts as false)."""
    return F.count(F.when(condition, F.lit(1)))


def nan_to_null(c: str | Column) -> Column:
    return F.when(F.isnan(col(c)), F.lit(None).cast("double")).otherwise(col(c))


def seeded_unit(seed: int, *cols: str | Column) -> Column:
    """A deterministic pseudo-random number in [0, 1) from a seed and key columns.

    Uses the 64-bit xxHash of the seed and the keys, so the value depends only
    on the data, never on partitioning or row order.
    """
    h = F.xxhash64(F.lit(seed), *[col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def risk_level(score: str | Column = "risk_score") -> Column:
    """Tier of a composite risk score; intervals are right-closed."""
    s = col(score)
    e = config.TIER_EDGES
    names = [t[0] for t in config.RISK_TIERS]
    expr = F.when((s > e[0]) & (s <= e[1]), names[0])
    for i in range(1, len(names)):
        expr = expr.when((s > e[i]) & (s <= e[i + 1]), names[i])
    return expr.otherwise(F.lit(None).cast("string"))


def grid_index(p: str | Column) -> Column:
    """Number of alert-grid thresholds at or below probability ``p`` (0-99).

    A first guess from the grid spacing is corrected by comparing ``p`` with
    the exact double thresholds, so the result agrees with ``p >= t_i``.
    """
    p = col(p)
    last = config.GRID_POINTS - 1

    def t(i: Column) -> Column:
        return F.lit(config.GRID_START) + i.cast("double") * F.lit(config.GRID_STEP)

    i0 = F.least(F.greatest(F.floor((p - F.lit(config.GRID_START)) / F.lit(config.GRID_STEP)), F.lit(-1)), F.lit(last))
    i1 = F.when((i0 < last) & (t(i0 + 1) <= p), i0 + 1).otherwise(i0)
    i2 = F.when((i1 >= 0) & (t(i1) > p), i1 - 1).otherwise(i1)
    return (i2 + 1).cast("int")
