"""Reporting marts: the star schema, its measures and analyst-facing tables.

The fact table is the scored table with a dense ``transaction_id``; the
dimensions are small aggregates of it (types, observed steps) or the fixed
risk tiers. Fact-to-dimension joins are plain equi-joins: the dimensions are
tiny, and adaptive execution turns such joins into broadcasts once it has
measured the dimension's actual size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmonitor import config
from txmonitor.config import RISK, RiskSettings
from txmonitor.functions.columns import count_where, safe_divide, seeded_unit, step_day, step_hour
from txmonitor.functions.stats import positions
from txmonitor.operators.scoring import SC_CTE, dim_risk_level
from txmonitor.operators.tuning import SWEEP_CTES

MONEY_SUM = "decimal(25,2)"


def fact_transactions(sc: DataFrame) -> DataFrame:
    """One fact row per scored payment, numbered 1..n in ``txn_id`` order."""
    numbered = positions(sc, "txn_id", "transaction_id")
    return numbered.select(
        F.col("transaction_id").cast("bigint").alias("transaction_id"),
        "txn_id",
        "step",
        step_day("step").alias("day"),
        step_hour("step").alias("hour"),
        F.col("type").alias("type_key"),
        "amount",
        "fraud_probability",
        "anomaly_score_norm",
        "risk_score",
        F.col("risk_level").alias("risk_level_key"),
        "predicted_fraud",
        F.col("isFraud").alias("is_fraud_actual"),
        "nameOrig",
        "nameDest",
    )


def dim_transaction_type(sc: DataFrame) -> DataFrame:
    """Per raw type: volume, total amount, frauds, mean risk and fraud rate."""
    agg = (
        sc.filter(F.col("type").isNotNull())
        .groupBy(F.col("type").alias("type_key"))
        .agg(
            F.count("amount").alias("transactions"),
            F.round(F.sum("amount").cast("double"), 2).alias("total_amount"),
            F.sum("isFraud").cast("bigint").alias("frauds"),
            F.round(F.avg("risk_score"), 2).alias("avg_risk"),
        )
    )
    return agg.withColumn(
        "fraud_rate_pct", F.round(safe_divide(F.col("frauds") * F.lit(100.0), F.col("transactions")), 4)
    )


def dim_date(sc: DataFrame) -> DataFrame:
    """Every observed step with its day, hour of day and week, in step order."""
    steps = sc.select("step").distinct()
    return steps.select(
        "step",
        step_day("step").alias("day"),
        step_hour("step").alias("hour"),
        F.expr("CAST((step div 24) div 7 + 1 AS INT)").alias("week"),
    ).orderBy(F.asc_nulls_last("step"))


def star_view(fact: DataFrame, dim_type: DataFrame, dim_risk: DataFrame, dim_dt: DataFrame) -> DataFrame:
    """The fact joined many-to-one to its three dimensions; row count is preserved."""
    t = dim_type.select("type_key", F.col("fraud_rate_pct").alias("type_fraud_rate_pct"))
    r = dim_risk.select("risk_level_key", "risk_order", "action", "sla_hours")
    d = dim_dt.filter(F.col("step").isNotNull()).select("step", "week")
    return (
        fact.join(t, "type_key", "left")
        .join(F.broadcast(r), "risk_level_key", "left")  # one row for each of the four tiers
        .join(d, "step", "left")
        .select(
            "txn_id",
            "transaction_id",
            "type_key",
            "risk_level_key",
            "step",
            "amount",
            "risk_score",
            "is_fraud_actual",
            "type_fraud_rate_pct",
            "risk_order",
            "action",
            "sla_hours",
            "week",
        )
    )


def fact_measures(fact: DataFrame, threshold: float, by: tuple[str, ...] = ("day",), settings: RiskSettings = RISK) -> DataFrame:
    """Report measures over the fact under any grouping (default: per day)."""
    return fact.groupBy(*by).agg(
        F.sum("is_fraud_actual").cast("bigint").alias("total_fraud"),
        (F.lit(100.0) * F.sum("is_fraud_actual") / F.count(F.lit(1))).cast("double").alias("fraud_rate_pct"),
        count_where(F.col("risk_score") >= settings.alert_score).alias("high_risk_alerts"),
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
        F.avg("risk_score").alias("avg_risk_score"),
        F.lit(threshold).cast("double").alias("recommended_threshold"),
    )


def type_fraud_report(sc: DataFrame) -> DataFrame:
    """Per type (NULL a group): volume, frauds, fraud rate and mean amount, highest rate first."""
    return (
        sc.groupBy(F.col("type").alias("transaction_type"))
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.sum("isFraud").cast("bigint").alias("fraud_transactions"),
            F.round(F.lit(100.0) * F.sum("isFraud") / F.count(F.lit(1)), 4).alias("fraud_rate_pct"),
            F.round(F.sum("amount").cast("double") / F.count("amount"), 2).alias("avg_transaction_amount"),
        )
        .orderBy(F.desc_nulls_last("fraud_rate_pct"), F.asc_nulls_last("transaction_type"))
    )


def dashboard_measures(sc: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Dashboard totals: volume, frauds, fraud rate as a fraction, alerts, mean fraud amount."""
    fraud = F.col("isFraud") == 1
    return sc.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        count_where(fraud).alias("fraud_transactions"),
        safe_divide(count_where(fraud), F.count(F.lit(1))).alias("fraud_rate"),
        count_where(F.col("risk_level") == "Critical").alias("critical_alerts"),
        count_where(F.col("risk_level").isin("High", "Critical")).alias("high_critical_alerts"),
        (F.sum(F.when(fraud, F.col("amount"))).cast("double") / F.count(F.when(fraud, F.col("amount")))).alias(
            "avg_fraud_amount"
        ),
    )


def alert_queue(sc: DataFrame) -> DataFrame:
    """High and Critical payments with review SLA and action, highest risk first."""
    tiers = dim_risk_level(sc.sparkSession).select(F.col("risk_level_key").alias("risk_level"), "sla_hours", "action")
    return (
        sc.filter(F.col("risk_level").isin("High", "Critical"))
        .join(F.broadcast(tiers), "risk_level")
        .select("txn_id", "nameOrig", "nameDest", "amount", "risk_score", "risk_level", "sla_hours", "action")
        .orderBy(F.desc("risk_score"), F.asc("txn_id"))
    )


def alert_backlog(sc: DataFrame) -> DataFrame:
    """Per day and tier: High and Critical alerts opened, and the review hours their deadlines require."""
    hours = {name: sla for name, _, _, _, _, sla in config.RISK_TIERS if name in ("High", "Critical")}
    per_alert = F.when(F.col("risk_level") == "High", F.lit(hours["High"])).otherwise(F.lit(hours["Critical"]))
    return (
        sc.filter(F.col("risk_level").isin(*hours))
        .groupBy(step_day("step").alias("day"), "risk_level")
        .agg(F.count(F.lit(1)).alias("alerts_opened"), F.sum(per_alert).cast("bigint").alias("review_hours"))
    )


def qa_sample(sc: DataFrame, rate: float = RISK.qa_sample_rate, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of auto-approved Low payments.

    Each Low row is kept when a seeded hash of its ``txn_id`` falls below
    ``rate``, so reruns and any partitioning keep the same rows.
    """
    return sc.filter((F.col("risk_level") == "Low") & (seeded_unit(seed, "txn_id") < rate))


def dim_customer_origin(sc: DataFrame) -> DataFrame:
    """One row per sender: activity count, ever zeroed out, ever fraud, highest risk."""
    zeroed = (F.col("oldbalanceOrg") > 0) & (F.col("newbalanceOrig") == 0)
    return (
        sc.filter(F.col("nameOrig").isNotNull())
        .groupBy("nameOrig")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.when(count_where(zeroed) > 0, 1).otherwise(0).cast("int").alias("ever_zeroed_out"),
            F.when(count_where(F.col("isFraud") == 1) > 0, 1).otherwise(0).cast("int").alias("ever_fraud"),
            F.max("risk_score").alias("max_risk_score"),
        )
    )


def dim_customer_destination(sc: DataFrame) -> DataFrame:
    """One row per receiver: payments received and a merchant flag."""
    return (
        sc.filter(F.col("nameDest").isNotNull())
        .groupBy("nameDest")
        .agg(F.count(F.lit(1)).alias("received_txn"))
        .withColumn("is_merchant", F.col("nameDest").startswith("M").cast("int"))
    )


def dimension_labels(dim_type: DataFrame, dim_dt: DataFrame) -> DataFrame:
    """Monitoring priority per type and part-of-day period per hour."""
    types = dim_type.select(
        F.lit("type").alias("dimension"),
        F.col("type_key").alias("member"),
        F.when(F.col("type_key").isin(*config.SUSPICIOUS_TYPES), "High").otherwise("Standard").alias("label"),
    )
    hour = F.col("hour")
    period = None
    for lo, hi, name in config.DAY_PERIODS:
        cond = (hour >= lo) & (hour <= hi)
        period = F.when(cond, name) if period is None else period.when(cond, name)
    hours = (
        dim_dt.filter(hour.isNotNull())
        .select("hour")
        .distinct()
        .select(F.lit("hour").alias("dimension"), hour.cast("string").alias("member"), period.alias("label"))
    )
    return types.unionByName(hours)


def kpi_rows(spark, pairs: list[tuple[str, float | None]]) -> DataFrame:
    """A (metric, value) table from already computed headline figures."""
    return spark.createDataFrame([(m, None if v is None else float(v)) for m, v in pairs], "metric string, value double")


# Reference SQL (DuckDB dialect) over the raw ``payments`` and ``model_scores`` views.
DIM_TRANSACTION_TYPE_SQL = (
    SC_CTE
    + """SELECT type AS type_key, count(amount) AS transactions, round(CAST(sum(amount) AS DOUBLE), 2) AS total_amount,
       CAST(sum(isFraud) AS BIGINT) AS frauds, round(avg(risk_score), 2) AS avg_risk,
       round(CASE WHEN count(amount) = 0 THEN NULL ELSE CAST(sum(isFraud) AS DOUBLE) * 100.0 / count(amount) END, 4) AS fraud_rate_pct
FROM sc WHERE type IS NOT NULL GROUP BY type"""
)
DIM_DATE_SQL = (
    SC_CTE
    + """SELECT step, CAST(step // 24 AS INTEGER) AS day, CAST(step % 24 AS INTEGER) AS hour,
       CAST(step // 24 // 7 + 1 AS INTEGER) AS week
FROM (SELECT DISTINCT step FROM sc) ORDER BY step NULLS LAST"""
)
TYPE_FRAUD_REPORT_SQL = (
    SC_CTE
    + """SELECT type AS transaction_type, count(*) AS total_transactions, CAST(sum(isFraud) AS BIGINT) AS fraud_transactions,
       round(100.0 * CAST(sum(isFraud) AS DOUBLE) / count(*), 4) AS fraud_rate_pct,
       round(CAST(sum(amount) AS DOUBLE) / count(amount), 2) AS avg_transaction_amount
FROM sc GROUP BY type ORDER BY fraud_rate_pct DESC NULLS LAST, transaction_type NULLS LAST"""
)
DASHBOARD_MEASURES_SQL = (
    SC_CTE
    + """SELECT count(*) AS total_transactions, count(*) FILTER (WHERE isFraud = 1) AS fraud_transactions,
       CASE WHEN count(*) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE isFraud = 1) AS DOUBLE) / count(*) END AS fraud_rate,
       count(*) FILTER (WHERE risk_level = 'Critical') AS critical_alerts,
       count(*) FILTER (WHERE risk_level IN ('High', 'Critical')) AS high_critical_alerts,
       CAST(sum(amount) FILTER (WHERE isFraud = 1) AS DOUBLE) / count(amount) FILTER (WHERE isFraud = 1) AS avg_fraud_amount
FROM sc"""
)
ALERT_QUEUE_SQL = (
    SC_CTE
    + """SELECT txn_id, nameOrig, nameDest, amount, risk_score, risk_level,
       CAST(CASE risk_level WHEN 'High' THEN 1 ELSE 0 END AS INTEGER) AS sla_hours,
       CASE risk_level WHEN 'High' THEN 'Priority queue (SLA 1h)' ELSE 'Immediate escalation / page on-call' END AS action
FROM sc WHERE risk_level IN ('High', 'Critical') ORDER BY risk_score DESC, txn_id"""
)
DIM_CUSTOMER_ORIGIN_SQL = (
    SC_CTE
    + """SELECT nameOrig, count(*) AS txn_count,
       CAST(max(CASE WHEN oldbalanceOrg > 0 AND newbalanceOrig = 0 THEN 1 ELSE 0 END) AS INTEGER) AS ever_zeroed_out,
       CAST(max(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) AS INTEGER) AS ever_fraud,
       max(risk_score) AS max_risk_score
FROM sc WHERE nameOrig IS NOT NULL GROUP BY nameOrig"""
)
DIM_CUSTOMER_DESTINATION_SQL = (
    SC_CTE
    + """SELECT nameDest, count(*) AS received_txn, CAST(CASE WHEN nameDest LIKE 'M%' THEN 1 ELSE 0 END AS INTEGER) AS is_merchant
FROM sc WHERE nameDest IS NOT NULL GROUP BY nameDest"""
)
DIMENSION_LABELS_SQL = (
    SC_CTE
    + """SELECT 'type' AS dimension, type AS member,
       CASE WHEN type IN ('TRANSFER', 'CASH_OUT') THEN 'High' ELSE 'Standard' END AS label
FROM (SELECT DISTINCT type FROM sc WHERE type IS NOT NULL)
UNION ALL
SELECT 'hour', CAST(h AS VARCHAR),
       CASE WHEN h <= 5 THEN 'Night' WHEN h <= 11 THEN 'Morning' WHEN h <= 17 THEN 'Afternoon' ELSE 'Evening' END
FROM (SELECT DISTINCT step % 24 AS h FROM sc WHERE step IS NOT NULL)"""
)

FACT_TRANSACTIONS_SQL = (
    SC_CTE
    + """SELECT row_number() OVER (ORDER BY txn_id) AS transaction_id, txn_id, step,
       CAST(step // 24 AS INTEGER) AS day, CAST(step % 24 AS INTEGER) AS hour, type AS type_key, amount,
       fraud_probability, anomaly_score_norm, risk_score, risk_level AS risk_level_key, predicted_fraud,
       isFraud AS is_fraud_actual, nameOrig, nameDest
FROM sc"""
)
STAR_VIEW_SQL = (
    SC_CTE
    + """, fact AS (
    SELECT row_number() OVER (ORDER BY txn_id) AS transaction_id, txn_id, step, type AS type_key, amount, risk_score,
           risk_level AS risk_level_key, isFraud AS is_fraud_actual FROM sc),
dt AS (
    SELECT type AS type_key,
           round(CASE WHEN count(amount) = 0 THEN NULL ELSE CAST(sum(isFraud) AS DOUBLE) * 100.0 / count(amount) END, 4) AS rate
    FROM sc WHERE type IS NOT NULL GROUP BY type),
dr AS (SELECT * FROM (VALUES ('Low', 1, 'Auto-approve (sample 1%)', NULL), ('Medium', 2, 'Daily batch review', 24),
                             ('High', 3, 'Priority queue (SLA 1h)', 1), ('Critical', 4, 'Immediate escalation / page on-call', 0))
       t(risk_level_key, risk_order, action, sla_hours))
SELECT f.txn_id, f.transaction_id, f.type_key, f.risk_level_key, f.step, f.amount, f.risk_score, f.is_fraud_actual,
       dt.rate AS type_fraud_rate_pct, CAST(dr.risk_order AS INTEGER) AS risk_order, dr.action,
       CAST(dr.sla_hours AS INTEGER) AS sla_hours, CAST(f.step // 24 // 7 + 1 AS INTEGER) AS week
FROM fact f LEFT JOIN dt USING (type_key) LEFT JOIN dr USING (risk_level_key)"""
)

# Per-day fact measures; ``tuned`` is the alert-rules row (see tuning).
FACT_MEASURES_SELECT = """SELECT CAST(step // 24 AS INTEGER) AS day, CAST(sum(isFraud) AS BIGINT) AS total_fraud,
       100.0 * CAST(sum(isFraud) AS DOUBLE) / count(*) AS fraud_rate_pct,
       count(*) FILTER (WHERE risk_score >= 50) AS high_risk_alerts,
       CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount,
       avg(risk_score) AS avg_risk_score,
       (SELECT recommended_threshold FROM tuned) AS recommended_threshold
FROM sc GROUP BY 1"""

FACT_MEASURES_SQL = (
    SC_CTE
    + SWEEP_CTES
    + ", tuned AS (SELECT b.threshold AS recommended_threshold FROM best b)\n"
    + FACT_MEASURES_SELECT
)


def _rates_ctes(prefix: str, score: str, source: str = "sc") -> str:
    """Exact AUC and step-wise AP of ``score`` over labelled ``source`` rows, as CTEs named ``<prefix>_*``."""
    return f""", {prefix}_lab AS (SELECT {score} AS s, isFraud AS y FROM {source} WHERE isFraud IS NOT NULL AND {score} IS NOT NULL),
{prefix}_g AS (SELECT s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg FROM {prefix}_lab GROUP BY s),
{prefix}_c AS (SELECT s, pos, neg, sum(pos) OVER (ORDER BY s DESC) AS pos_cum, sum(neg) OVER (ORDER BY s DESC) AS neg_cum FROM {prefix}_g),
{prefix}_tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM {prefix}_g),
{prefix}_m AS (
    SELECT CASE WHEN P > 0 AND N > 0 THEN
               CAST((SELECT sum(pos * (2 * (N - neg_cum) + neg)) FROM {prefix}_c) AS DOUBLE)
               / (CAST(P AS DOUBLE) * CAST(N AS DOUBLE) * 2.0) END AS auc,
           CASE WHEN P > 0 THEN (SELECT sum(pos * (CAST(pos_cum AS DOUBLE) / CAST(pos_cum + neg_cum AS DOUBLE))) FROM {prefix}_c) / P END AS ap
    FROM {prefix}_tot)
"""


_KPI_CTES = (
    SC_CTE
    + SWEEP_CTES
    + _rates_ctes("rf", "fraud_probability")
    + _rates_ctes("iso", "anomaly_score_norm")
    + """, prof AS (
    SELECT (SELECT count(*) FROM payments) AS raw_rows, count(*) AS clean_rows,
           (SELECT count(*) FROM payments) - count(*) AS dup_removed,
           sum(isFraud) AS fraud_count, round(avg(isFraud) * 100.0, 4) AS fraud_rate FROM px),
bm AS (
    SELECT count(*) FILTER (WHERE isFraud = 1 AND predicted_fraud = 1) AS tp,
           count(*) FILTER (WHERE isFraud <> 1 AND predicted_fraud = 1) AS fp,
           count(*) FILTER (WHERE isFraud = 1 AND predicted_fraud <> 1) AS fn
    FROM sc WHERE isFraud IS NOT NULL),
bm_r AS (
    SELECT round(CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END, 4) AS precision,
           round(CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END, 4) AS recall,
           round(CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END, 4) AS f1 FROM bm),
fl_joined AS (SELECT px.isFraud, cur.anomaly_score FROM px JOIN cur USING (txn_id)),
fl_vals AS (
    SELECT anomaly_score AS v, row_number() OVER (ORDER BY anomaly_score) - 1 AS r
    FROM fl_joined WHERE anomaly_score IS NOT NULL),
fl_pos AS (
    SELECT (1.0 - (SELECT avg(CASE WHEN isFraud = 1 THEN 1.0 ELSE 0.0 END) FROM fl_joined WHERE isFraud IS NOT NULL))
           * ((SELECT count(*) FROM fl_vals) - 1) AS h, (SELECT count(*) FROM fl_vals) AS n),
fl_cut AS (
    SELECT lo.v + (h - floor(h)) * (hi.v - lo.v) AS c FROM fl_pos, fl_vals lo, fl_vals hi
    WHERE lo.r = CAST(floor(h) AS BIGINT) AND hi.r = least(CAST(floor(h) AS BIGINT) + 1, n - 1)),
fl_rec AS (
    SELECT round(CAST(count(*) FILTER (WHERE isFraud = 1 AND anomaly_score > (SELECT c FROM fl_cut)) AS DOUBLE)
                 / nullif(count(*) FILTER (WHERE isFraud = 1), 0), 4) AS recall
    FROM fl_joined WHERE isFraud IS NOT NULL),
alerts AS (
    SELECT count(*) FILTER (WHERE risk_level IN ('High', 'Critical')) AS high,
           count(*) FILTER (WHERE risk_level = 'Critical') AS critical,
           count(*) AS rows, round(CAST(sum(amount) AS DOUBLE), 2) AS volume, sum(isFraud) AS frauds FROM sc)
"""
)

KPI_SUMMARY_SQL = (
    _KPI_CTES
    + """SELECT metric, CAST(value AS DOUBLE) AS value FROM (
    SELECT 'raw_rows' AS metric, CAST(raw_rows AS DOUBLE) AS value FROM prof
    UNION ALL SELECT 'clean_rows', clean_rows FROM prof
    UNION ALL SELECT 'dup_removed', dup_removed FROM prof
    UNION ALL SELECT 'fraud_count', fraud_count FROM prof
    UNION ALL SELECT 'fraud_rate', fraud_rate FROM prof
    UNION ALL SELECT 'rf_auc', round(auc, 4) FROM rf_m
    UNION ALL SELECT 'rf_ap', round(ap, 4) FROM rf_m
    UNION ALL SELECT 'rf_precision', precision FROM bm_r
    UNION ALL SELECT 'rf_recall', recall FROM bm_r
    UNION ALL SELECT 'rf_f1', f1 FROM bm_r
    UNION ALL SELECT 'iso_auc', round(auc, 4) FROM iso_m
    UNION ALL SELECT 'iso_recall', recall FROM fl_rec
    UNION ALL SELECT 'high_risk_flagged', high FROM alerts
    UNION ALL SELECT 'critical_flagged', critical FROM alerts)"""
)

KPI_MEASURES_SQL = (
    _KPI_CTES
    + """SELECT metric, CAST(value AS DOUBLE) AS value FROM (
    SELECT 'Total Transactions' AS metric, CAST(rows AS DOUBLE) AS value FROM alerts
    UNION ALL SELECT 'Total Volume USD', volume FROM alerts
    UNION ALL SELECT 'Fraud Detected', frauds FROM alerts
    UNION ALL SELECT 'Fraud Rate %', fraud_rate FROM prof
    UNION ALL SELECT 'High+Critical Flagged', high FROM alerts
    UNION ALL SELECT 'Model Recall', recall FROM bm_r
    UNION ALL SELECT 'Model Precision', precision FROM bm_r
    UNION ALL SELECT 'Model ROC AUC', round(auc, 4) FROM rf_m
    UNION ALL SELECT 'Recommended Threshold', threshold FROM best
    UNION ALL SELECT 'Expected Cost USD', expected_cost FROM best)"""
)

FACT_MODEL_METRICS_SQL = (
    _KPI_CTES
    + _rates_ctes("raw", "anomaly_score", "fl_joined")
    + """, rf_at AS (
    SELECT count(*) FILTER (WHERE isFraud = 1 AND fraud_probability >= (SELECT threshold FROM best)) AS tp,
           count(*) FILTER (WHERE isFraud <> 1 AND fraud_probability >= (SELECT threshold FROM best)) AS fp,
           count(*) FILTER (WHERE isFraud = 1 AND NOT coalesce(fraud_probability >= (SELECT threshold FROM best), false)) AS fn
    FROM sc WHERE isFraud IS NOT NULL),
iso_at AS (
    SELECT count(*) FILTER (WHERE isFraud = 1 AND anomaly_score > (SELECT c FROM fl_cut)) AS tp,
           count(*) FILTER (WHERE isFraud <> 1 AND anomaly_score > (SELECT c FROM fl_cut)) AS fp,
           count(*) FILTER (WHERE isFraud = 1 AND NOT anomaly_score > (SELECT c FROM fl_cut)) AS fn
    FROM fl_joined WHERE isFraud IS NOT NULL AND anomaly_score IS NOT NULL)
SELECT 'random_forest' AS model, round(rf_m.auc, 4) AS roc_auc,
       round(CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END, 4) AS precision,
       round(CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END, 4) AS recall,
       round(CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END, 4) AS f1,
       (SELECT threshold FROM best) AS threshold
FROM rf_at, rf_m
UNION ALL
SELECT 'isolation_forest', round(raw_m.auc, 4),
       round(CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END, 4),
       round(CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END, 4),
       round(CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END, 4),
       (SELECT c FROM fl_cut)
FROM iso_at, raw_m"""
)
