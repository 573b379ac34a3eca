"""Model features and the amount cut-off they depend on.

Features are computed from the deduplicated table ``px``. Money differences
are taken in exact decimals and only then turned into doubles, so a balance
error of exactly zero stays zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txmonitor import config
from txmonitor.config import MODEL
from txmonitor.functions.columns import flag, step_hour
from txmonitor.functions.stats import approx_quantile, exact_quantile
from txmonitor.operators.cleaning import PX_CTE


def _d(name: str) -> Column:
    return F.col(name).cast("double")


def numeric_feature_columns(cutoff: float | None) -> dict[str, Column]:
    """The thirteen numeric features, NULLs left NULL; flags are 0 on NULL."""
    divisor = F.col("oldbalanceOrg") + F.lit(1)
    high = flag(_d("amount") > F.lit(cutoff)) if cutoff is not None else F.lit(0)
    return {
        "amount": _d("amount"),
        "oldbalanceOrg": _d("oldbalanceOrg"),
        "newbalanceOrig": _d("newbalanceOrig"),
        "oldbalanceDest": _d("oldbalanceDest"),
        "newbalanceDest": _d("newbalanceDest"),
        "errorBalanceOrig": (F.col("newbalanceOrig") + F.col("amount") - F.col("oldbalanceOrg")).cast("double"),
        "errorBalanceDest": (F.col("oldbalanceDest") + F.col("amount") - F.col("newbalanceDest")).cast("double"),
        "origZeroedOut": flag((F.col("oldbalanceOrg") > 0) & (F.col("newbalanceOrig") == 0)),
        "destWasEmpty": flag(F.col("oldbalanceDest") == 0),
        "amtToOrigBal": F.when(divisor == 0, F.lit(None).cast("double")).otherwise(
            _d("amount") / divisor.cast("double")
        ),
        "isMerchantDest": flag(F.col("nameDest").startswith("M")),
        "hour": step_hour("step").cast("double"),
        "highAmount": high,
    }


def type_vocabulary(px: DataFrame) -> list[str]:
    """Distinct non-NULL raw type values, in code-point order."""
    return sorted(r["type"] for r in px.select("type").filter(F.col("type").isNotNull()).distinct().collect())


def feature_names(vocabulary: list[str]) -> list[str]:
    return list(config.NUMERIC_FEATURES) + [f"type_{v}" for v in vocabulary]


def feature_matrix(
    px: DataFrame, cutoff: float | None, vocabulary: list[str], kept: tuple[str, ...] = ("txn_id", "isFraud")
) -> DataFrame:
    """The ``kept`` columns and the feature array: numeric features then type indicators."""
    numeric = numeric_feature_columns(cutoff)
    values = [F.coalesce(numeric[name].cast("double"), F.lit(0.0)) for name in config.NUMERIC_FEATURES]
    values += [F.when(F.col("type") == v, 1.0).otherwise(0.0) for v in vocabulary]
    return px.select(*kept, F.array(*values).alias("features"))


def high_amount_quantile(px: DataFrame, q: float = MODEL.high_amount_quantile) -> tuple[float | None, DataFrame]:
    """Exact interpolated amount quantile and the number of payments above it."""
    cutoff = exact_quantile(px, "amount", q)
    return cutoff, _cutoff_row(px, cutoff)


def approx_high_amount_quantile(px: DataFrame, q: float = MODEL.high_amount_quantile) -> tuple[float | None, DataFrame]:
    """One-pass sketch quantile (rank error at most 0.001 of the rows) and the number of payments above it."""
    cutoff = approx_quantile(px, "amount", q)
    return cutoff, _cutoff_row(px, cutoff)


def _cutoff_row(px: DataFrame, cutoff: float | None) -> DataFrame:
    above = F.count(F.when(F.col("amount").cast("double") > F.lit(cutoff), 1)) if cutoff is not None else F.lit(0)
    return px.agg(F.lit(cutoff).cast("double").alias("cutoff"), above.cast("bigint").alias("flagged"))


# Reference SQL (DuckDB dialect) over the raw ``payments`` view.
HIGH_AMOUNT_QUANTILE_SQL = (
    PX_CTE
    + """, cut AS (SELECT quantile_cont(CAST(amount AS DOUBLE), 0.99) AS c FROM px)
SELECT (SELECT c FROM cut) AS cutoff, count(*) FILTER (WHERE CAST(amount AS DOUBLE) > (SELECT c FROM cut)) AS flagged FROM px"""
)

FEATURE_MATRIX_SQL = (
    PX_CTE
    + """, cut AS (SELECT quantile_cont(CAST(amount AS DOUBLE), 0.99) AS c FROM px)
SELECT txn_id, isFraud, [
    coalesce(CAST(amount AS DOUBLE), 0.0),
    coalesce(CAST(oldbalanceOrg AS DOUBLE), 0.0),
    coalesce(CAST(newbalanceOrig AS DOUBLE), 0.0),
    coalesce(CAST(oldbalanceDest AS DOUBLE), 0.0),
    coalesce(CAST(newbalanceDest AS DOUBLE), 0.0),
    coalesce(CAST(newbalanceOrig + amount - oldbalanceOrg AS DOUBLE), 0.0),
    coalesce(CAST(oldbalanceDest + amount - newbalanceDest AS DOUBLE), 0.0),
    CASE WHEN oldbalanceOrg > 0 AND newbalanceOrig = 0 THEN 1.0 ELSE 0.0 END,
    CASE WHEN oldbalanceDest = 0 THEN 1.0 ELSE 0.0 END,
    coalesce(CASE WHEN oldbalanceOrg + 1 = 0 THEN NULL ELSE CAST(amount AS DOUBLE) / CAST(oldbalanceOrg + 1 AS DOUBLE) END, 0.0),
    CASE WHEN nameDest LIKE 'M%' THEN 1.0 ELSE 0.0 END,
    coalesce(CAST(((step % 24) + 24) % 24 AS DOUBLE), 0.0),
    CASE WHEN CAST(amount AS DOUBLE) > (SELECT c FROM cut) THEN 1.0 ELSE 0.0 END
] || list_transform(
    (SELECT list(t ORDER BY t) FROM (SELECT DISTINCT type AS t FROM px WHERE type IS NOT NULL)),
    lambda v: CASE WHEN type = v THEN 1.0 ELSE 0.0 END
) AS features FROM px"""
)
