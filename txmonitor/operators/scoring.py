"""Current model scores, composite risk scores and score-based flags.

``merge_latest_scores`` turns the append-only score log into one current
score per payment. ``blend_risk_scores`` joins payments to those scores and
derives the normalised anomaly score, the composite risk score, its tier and
the predicted label: the scored table ``sc`` that reporting reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmonitor import config, schema
from txmonitor.config import RISK, RiskSettings
from txmonitor.functions.columns import count_where, flag, nan_to_null, normalized_type, risk_level, round_half_even, step_week
from txmonitor.functions.stats import exact_quantile
from txmonitor.operators.cleaning import PX_CTE

SCORE_COLUMNS = ("txn_id", "model_version", "scored_at", "fraud_probability", "anomaly_score")


def merge_latest_scores(log: DataFrame, payments: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Upsert score-log rows into the current-score table, one row per payment.

    Rows for payments not in ``payments`` are ignored and a NaN probability
    counts as NULL. A payment's current score is the latest ``scored_at``,
    then the greater model version, probability and anomaly score (NULL
    lowest). The winner is a pure function of the rows seen, so applying the
    log in any batches, in any order, or twice gives the same table.
    """
    incoming = (
        log.join(payments.select("txn_id"), "txn_id", "left_semi")
        .select(*SCORE_COLUMNS)
        .withColumn("fraud_probability", nan_to_null("fraud_probability"))
    )
    candidates = incoming if current is None else current.select(*SCORE_COLUMNS).unionByName(incoming)
    # Struct comparison follows the field order and ranks NULL lowest, which is
    # exactly the winner order; max() combines map-side, so a payment scored
    # many times never concentrates in one task.
    best = F.max(F.struct("scored_at", "model_version", "fraud_probability", "anomaly_score")).alias("_best")
    return candidates.groupBy("txn_id").agg(best).select(
        "txn_id", *[F.col(f"_best.{c}").alias(c) for c in SCORE_COLUMNS[1:]]
    )


def anomaly_bounds(joined: DataFrame) -> tuple[float | None, float | None]:
    row = joined.agg(F.min("anomaly_score").alias("lo"), F.max("anomaly_score").alias("hi")).first()
    return row["lo"], row["hi"]


def normalized_anomaly(lo: float | None, hi: float | None, score: str = "anomaly_score") -> F.Column:
    """Min-max scaled anomaly score on 0-100, 2 decimals; NULL on a zero range."""
    a = F.col(score)
    if lo is None or hi is None or hi == lo:
        return F.lit(None).cast("double")
    scaled = F.lit(100.0) * (a - F.lit(lo)) / F.lit(hi - lo)
    return round_half_even(scaled, 2)


def with_risk(df: DataFrame, settings: RiskSettings = RISK) -> DataFrame:
    """Composite risk score, tier and predicted label from probability and anomaly."""
    p = F.col("fraud_probability")
    blended = F.lit(settings.probability_weight) * p * F.lit(100.0) + F.lit(settings.anomaly_weight) * F.col(
        "anomaly_score_norm"
    )
    return (
        df.withColumn("risk_score", round_half_even(blended, 2))
        .withColumn("risk_level", risk_level("risk_score"))
        .withColumn("predicted_fraud", flag(p >= settings.predict_threshold))
    )


def blend_risk_scores(px: DataFrame, current: DataFrame, settings: RiskSettings = RISK) -> DataFrame:
    """The scored table ``sc``: payments joined to current scores, with risk columns.

    The anomaly score's range is one small aggregate over the joined rows,
    then applied as literals in a single projection.
    """
    joined = px.join(current.select("txn_id", "fraud_probability", "anomaly_score"), "txn_id")
    lo, hi = anomaly_bounds(joined)
    scored = joined.withColumn("anomaly_score_norm", normalized_anomaly(lo, hi))
    return with_risk(scored, settings).select(*schema.SCORED_COLUMNS)


def anomaly_flag(px: DataFrame, current: DataFrame, cutoff: float | None = None) -> tuple[DataFrame, float | None]:
    """Flag payments whose anomaly score exceeds the quantile matching the fraud rate.

    The contamination ``f`` is the fraud share among labelled joined rows and
    the cut-off the exact (1 - f) quantile of their anomaly scores. Returns the
    flagged rows and the cut-off.
    """
    joined = px.select("txn_id", "isFraud").join(current.select("txn_id", "anomaly_score"), "txn_id")
    if cutoff is None:
        share = joined.agg(F.avg(F.when(F.col("isFraud").isNotNull(), (F.col("isFraud") == 1).cast("double")))).first()[0]
        cutoff = exact_quantile(joined, "anomaly_score", 1.0 - (share or 0.0))
    flagged = joined.select(
        "txn_id",
        "isFraud",
        "anomaly_score",
        flag(F.col("anomaly_score") > F.lit(cutoff) if cutoff is not None else F.lit(False)).alias("anomaly_flag"),
    )
    return flagged, cutoff


def top_risk(sc: DataFrame, k: int = RISK.top_risk_rows) -> DataFrame:
    """The ``k`` highest risk scores, NULL last, ties by lower ``txn_id``."""
    return sc.orderBy(F.desc_nulls_last("risk_score"), F.asc("txn_id")).limit(k)


def type_risk_summary(sc: DataFrame) -> DataFrame:
    """Per raw type: payments with an amount, total amount, frauds and mean risk."""
    return (
        sc.filter(F.col("type").isNotNull())
        .groupBy("type")
        .agg(
            F.count("amount").alias("txns"),
            F.round(F.sum("amount").cast("double"), 2).alias("total_amount"),
            F.sum("isFraud").cast("bigint").alias("frauds"),
            F.round(F.avg("risk_score"), 2).alias("avg_risk"),
        )
    )


def alert_counts(sc: DataFrame) -> DataFrame:
    """High-plus-Critical and Critical row counts."""
    return sc.agg(
        count_where(F.col("risk_level").isin("High", "Critical")).alias("high_risk_flagged"),
        count_where(F.col("risk_level") == "Critical").alias("critical_flagged"),
    )


def dim_risk_level(spark) -> DataFrame:
    """The four fixed risk tiers with order, score bounds, action and review SLA."""
    return spark.createDataFrame(
        list(config.RISK_TIERS),
        "risk_level_key string, risk_order int, score_min int, score_max int, action string, sla_hours int",
    )


def risk_level_distribution(sc: DataFrame) -> DataFrame:
    """Scored rows per tier, Low to Critical, empty tiers shown as 0."""
    tiers = dim_risk_level(sc.sparkSession).select(F.col("risk_level_key").alias("risk_level"), "risk_order")
    counts = sc.filter(F.col("risk_level").isNotNull()).groupBy("risk_level").agg(F.count(F.lit(1)).alias("n"))
    return (
        tiers.join(counts, "risk_level", "left")
        .select("risk_level", "risk_order", F.coalesce("n", F.lit(0)).cast("bigint").alias("txn_count"))
        .orderBy("risk_order")
    )


def alert_error_trend(sc: DataFrame) -> DataFrame:
    """False alarms and missed frauds per week, type and risk tier; High and Critical payments are alerts."""
    alert = F.coalesce(F.col("risk_level").isin("High", "Critical"), F.lit(False))
    fraud = F.col("isFraud") == 1
    return (
        sc.filter(F.col("isFraud").isNotNull())
        .groupBy(step_week().alias("week"), normalized_type("type").alias("type"), "risk_level")
        .agg(
            F.count("*").alias("payments"),
            F.count_if(fraud).alias("frauds"),
            F.count_if((F.col("isFraud") == 0) & alert).alias("false_alarms"),
            F.count_if(fraud & ~alert).alias("missed_frauds"),
        )
    )


# Reference SQL (DuckDB dialect) over the raw ``payments`` and ``model_scores`` views.
CUR_CTE = """cur AS (
    SELECT txn_id, model_version, scored_at, fraud_probability, anomaly_score FROM (
        SELECT s.txn_id, s.model_version, s.scored_at,
               CASE WHEN isnan(s.fraud_probability) THEN NULL ELSE s.fraud_probability END AS fraud_probability,
               s.anomaly_score,
               row_number() OVER (PARTITION BY s.txn_id ORDER BY s.scored_at DESC, s.model_version DESC,
                   (CASE WHEN isnan(s.fraud_probability) THEN NULL ELSE s.fraud_probability END) DESC NULLS LAST,
                   s.anomaly_score DESC NULLS LAST) AS rn
        FROM model_scores s WHERE s.txn_id IN (SELECT txn_id FROM payments)
    ) WHERE rn = 1
)"""

SC_CTE = (
    PX_CTE
    + ", "
    + CUR_CTE
    + """,
joined AS (
    SELECT px.*, cur.fraud_probability, cur.anomaly_score FROM px JOIN cur USING (txn_id)
),
bounds AS (SELECT min(anomaly_score) AS lo, max(anomaly_score) AS hi FROM joined),
normed AS (
    SELECT j.*,
           CASE WHEN b.hi = b.lo THEN NULL
                ELSE round_even(100.0 * (j.anomaly_score - b.lo) / (b.hi - b.lo) * 100.0, 0) / 100.0 END
               AS anomaly_score_norm
    FROM joined j, bounds b
),
risk AS (
    SELECT *, round_even((0.7 * fraud_probability * 100.0 + 0.3 * anomaly_score_norm) * 100.0, 0) / 100.0 AS risk_score
    FROM normed
),
sc AS (
    SELECT txn_id, step, type, amount, nameOrig, nameDest, oldbalanceOrg, newbalanceOrig, oldbalanceDest,
           newbalanceDest, fraud_probability, anomaly_score_norm, risk_score,
           CASE WHEN risk_score > -1 AND risk_score <= 25 THEN 'Low'
                WHEN risk_score > 25 AND risk_score <= 50 THEN 'Medium'
                WHEN risk_score > 50 AND risk_score <= 75 THEN 'High'
                WHEN risk_score > 75 AND risk_score <= 101 THEN 'Critical' END AS risk_level,
           CAST(CASE WHEN fraud_probability >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS predicted_fraud,
           isFraud
    FROM risk
)
"""
)

MERGE_LATEST_SCORES_SQL = "WITH " + CUR_CTE + "\nSELECT * FROM cur"
BLEND_RISK_SCORES_SQL = SC_CTE + "SELECT * FROM sc"
TOP_RISK_SQL = SC_CTE + "SELECT * FROM sc ORDER BY risk_score DESC NULLS LAST, txn_id LIMIT 500"
TYPE_RISK_SUMMARY_SQL = (
    SC_CTE
    + """SELECT type, count(amount) AS txns, round(CAST(sum(amount) AS DOUBLE), 2) AS total_amount,
       CAST(sum(isFraud) AS BIGINT) AS frauds, round(avg(risk_score), 2) AS avg_risk
FROM sc WHERE type IS NOT NULL GROUP BY type"""
)
RISK_LEVEL_DISTRIBUTION_SQL = (
    SC_CTE
    + """, tiers AS (SELECT * FROM (VALUES ('Low', 1), ('Medium', 2), ('High', 3), ('Critical', 4)) t(risk_level, risk_order))
SELECT t.risk_level, CAST(t.risk_order AS INTEGER) AS risk_order, CAST(count(sc.txn_id) AS BIGINT) AS txn_count
FROM tiers t LEFT JOIN sc ON sc.risk_level = t.risk_level GROUP BY t.risk_level, t.risk_order ORDER BY t.risk_order"""
)
ANOMALY_FLAG_SQL = (
    PX_CTE
    + ", "
    + CUR_CTE
    + """,
joined AS (SELECT px.txn_id, px.isFraud, cur.anomaly_score FROM px JOIN cur USING (txn_id)),
vals AS (
    SELECT anomaly_score AS v, row_number() OVER (ORDER BY anomaly_score) - 1 AS r
    FROM joined WHERE anomaly_score IS NOT NULL),
pos AS (
    SELECT (1.0 - (SELECT avg(CASE WHEN isFraud = 1 THEN 1.0 ELSE 0.0 END) FROM joined WHERE isFraud IS NOT NULL))
           * ((SELECT count(*) FROM vals) - 1) AS h,
           (SELECT count(*) FROM vals) AS n),
cut AS (
    SELECT lo.v + (h - floor(h)) * (hi.v - lo.v) AS c
    FROM pos, vals lo, vals hi
    WHERE lo.r = CAST(floor(h) AS BIGINT) AND hi.r = least(CAST(floor(h) AS BIGINT) + 1, n - 1))
SELECT txn_id, anomaly_score, CAST(CASE WHEN anomaly_score > (SELECT c FROM cut) THEN 1 ELSE 0 END AS INTEGER) AS anomaly_flag
FROM joined"""
)

#: DuckDB over ``payments`` and ``model_scores``: false alarms and missed frauds by week, type and tier.
ALERT_ERROR_TREND_SQL = (
    SC_CTE
    + """SELECT CAST((step // 24) // 7 + 1 AS INT) AS week, trim(upper(type), ' ') AS type, risk_level, count(*) AS payments,
  count(*) FILTER (isFraud = 1) AS frauds,
  count(*) FILTER (isFraud = 0 AND coalesce(risk_level IN ('High', 'Critical'), false)) AS false_alarms,
  count(*) FILTER (isFraud = 1 AND NOT coalesce(risk_level IN ('High', 'Critical'), false)) AS missed_frauds
FROM sc WHERE isFraud IS NOT NULL GROUP BY ALL"""
)
