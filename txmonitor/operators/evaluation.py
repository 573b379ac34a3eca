"""Classification quality of scores and predicted labels.

Every function takes any table with a label column and a score or predicted
label, so it applies to the production score log, held-out model output or
made-up rows alike. Curves group rows by distinct score first; running sums
along the score order use the distributed bucketed running totals.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmonitor.functions.columns import count_where, ratio_or_zero, safe_divide
from txmonitor.functions.stats import running_totals, sketched_quantiles
from txmonitor.operators.scoring import SC_CTE

LABEL = "isFraud"


def confusion_counts(df: DataFrame, label: str = LABEL, pred: str = "predicted_fraud") -> DataFrame:
    """One row: tn, fp, fn, tp over rows with a label."""
    y, p = F.col(label), F.col(pred)
    return df.filter(y.isNotNull()).agg(
        count_where((y != 1) & (p != 1)).alias("tn"),
        count_where((y != 1) & (p == 1)).alias("fp"),
        count_where((y == 1) & (p != 1)).alias("fn"),
        count_where((y == 1) & (p == 1)).alias("tp"),
    )


def _metrics_from_counts(counts: DataFrame, digits: int | None = 4) -> DataFrame:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")

    def r(c):
        return F.round(c, digits) if digits is not None else c

    return counts.select(
        "tn",
        "fp",
        "fn",
        "tp",
        r(ratio_or_zero(tp, tp + fp)).alias("precision"),
        r(ratio_or_zero(tp, tp + fn)).alias("recall"),
        r(ratio_or_zero(F.lit(2) * tp, F.lit(2) * tp + fp + fn)).alias("f1"),
    )


def binary_metrics(df: DataFrame, label: str = LABEL, pred: str = "predicted_fraud") -> DataFrame:
    """Confusion counts with positive-class precision, recall and F1 (4 dp)."""
    return _metrics_from_counts(confusion_counts(df, label, pred))


def classification_report(df: DataFrame, label: str = LABEL, pred: str = "predicted_fraud") -> DataFrame:
    """Per-class, macro, support-weighted and accuracy rows, unrounded.

    One aggregate produces the confusion counts; the five report rows are
    derived from that single row with ``inline``, never on the driver.
    """
    c = confusion_counts(df, label, pred)
    tn, fp, fn, tp = F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")
    n = tn + fp + fn + tp
    p1, r1, f1 = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn), ratio_or_zero(2 * tp, 2 * tp + fp + fn)
    p0, r0, f0 = ratio_or_zero(tn, tn + fn), ratio_or_zero(tn, tn + fp), ratio_or_zero(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp

    def weighted(a, b):
        return safe_divide(a * s0 + b * s1, n)

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("label"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("bigint").alias("support"),
        )

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", none, none, safe_divide(tn + tp, n), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), n),
    )
    return c.select(F.inline(rows))


def score_counts(df: DataFrame, score: str = "fraud_probability", label: str = LABEL) -> DataFrame:
    """Per distinct score: positives and negatives, over rows with label and score."""
    y = F.col(label)
    return (
        df.filter(y.isNotNull() & F.col(score).isNotNull() & ~F.isnan(score))
        .groupBy(F.col(score).cast("double").alias("score"))
        .agg(count_where(y == 1).alias("pos"), count_where(y != 1).alias("neg"))
    )


def _with_rates(df: DataFrame, score: str, label: str) -> tuple[DataFrame, DataFrame]:
    counts = score_counts(df, score, label)
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    cum = running_totals(counts, "score", ["pos", "neg"], descending=True)
    return cum, totals


def roc_curve(df: DataFrame, score: str = "fraud_probability", label: str = LABEL) -> DataFrame:
    """Every ROC point: (threshold, fpr, tpr) per distinct score, plus (+inf, 0, 0)."""
    cum, totals = _with_rates(df, score, label)
    t = totals.first()
    P, N = t["P"] or 0, t["N"] or 0
    fpr = (F.col("neg_cum") / F.lit(N)) if N else F.lit(None).cast("double")
    tpr = (F.col("pos_cum") / F.lit(P)) if P else F.lit(None).cast("double")
    points = cum.select(F.col("score").alias("threshold"), fpr.cast("double").alias("fpr"), tpr.cast("double").alias("tpr"))
    spark = df.sparkSession
    start = spark.createDataFrame(
        [(float("inf"), 0.0 if N else None, 0.0 if P else None)], "threshold double, fpr double, tpr double"
    )
    return start.unionByName(points)


def roc_auc(df: DataFrame, score: str = "fraud_probability", label: str = LABEL) -> DataFrame:
    """Exact ROC AUC with ties counted half: the Mann-Whitney statistic.

    For each distinct score s, its positives beat every negative below s and
    tie with the negatives at s. NULL when either class is absent.
    """
    cum, _ = _with_rates(df, score, label)
    # Running sums go from the highest score down, so neg_cum - neg counts the
    # negatives scored strictly above s: each such pair is lost, a tie is half lost.
    neg_above = F.col("neg_cum") - F.col("neg")
    losses = F.col("pos").cast("decimal(38,0)") * (F.lit(2) * neg_above + F.col("neg")).cast("decimal(38,0)")
    agg = cum.agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(losses).alias("_l"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double") * F.lit(2.0)
    return agg.select(
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0), F.lit(1.0) - F.col("_l").cast("double") / pairs
        ).alias("roc_auc"),
    )


def ranking_metrics(df: DataFrame, score: str = "fraud_probability", label: str = LABEL) -> DataFrame:
    """positives, negatives, roc_auc and average_precision from one pass over the score table."""
    cum, _ = _with_rates(df, score, label)
    neg_above = F.col("neg_cum") - F.col("neg")
    losses = F.col("pos").cast("decimal(38,0)") * (F.lit(2) * neg_above + F.col("neg")).cast("decimal(38,0)")
    precision = F.col("pos_cum") / (F.col("pos_cum") + F.col("neg_cum"))
    agg = cum.agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(losses).alias("_l"),
        F.sum(F.col("pos") * precision).alias("_ap"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double") * F.lit(2.0)
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return agg.select(
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
        F.when(both, F.lit(1.0) - F.col("_l").cast("double") / pairs).alias("roc_auc"),
        F.when(F.col("positives") > 0, F.col("_ap") / F.col("positives")).cast("double").alias("average_precision"),
    )


def approx_roc_auc(df: DataFrame, score: str = "fraud_probability", label: str = LABEL, bins: int = 1000) -> DataFrame:
    """ROC AUC from binned scores, within 0.005 of the exact one however the scores are spread.

    Approximate quantiles of the negatives' scores cut the range. Each cut value is a bin of its own, and so is
    each gap between two cuts, which holds about one ``bins``-th of the negatives at most. Only pairs within a
    gap are wrongly counted as ties. Counts of positives and negatives are exact.
    """
    y, s = F.col(label), F.col(score).cast("double")
    rows = df.filter(y.isNotNull() & s.isNotNull() & ~F.isnan(s)).select(label, s.alias("_score"))
    cuts = sorted(set(sketched_quantiles(rows.filter(y != 1), "_score", [i / bins for i in range(bins + 1)])))
    if not cuts:
        return roc_auc(rows, "_score", label)
    edges = [-math.inf, *cuts, math.inf]
    binned = Bucketizer(splits=edges, inputCol="_score", outputCol="_gap").transform(rows)
    above_cut = F.col("_score") > F.element_at(F.lit(edges), F.col("_gap").cast("int") + 1)
    return roc_auc(binned.select(label, (2 * F.col("_gap") + above_cut.cast("int")).alias("_bin")), "_bin", label)


def precision_recall_curve(df: DataFrame, score: str = "fraud_probability", label: str = LABEL) -> DataFrame:
    """Precision and recall per distinct score, plus the end row (NULL, 1, 0)."""
    cum, totals = _with_rates(df, score, label)
    P = totals.first()["P"] or 0
    recall = (F.col("pos_cum") / F.lit(P)) if P else F.lit(1.0)
    points = cum.select(
        F.col("score").alias("threshold"),
        (F.col("pos_cum") / (F.col("pos_cum") + F.col("neg_cum"))).cast("double").alias("precision"),
        recall.cast("double").alias("recall"),
    )
    end = df.sparkSession.createDataFrame([(None, 1.0, 0.0)], "threshold double, precision double, recall double")
    return points.unionByName(end)


def average_precision(df: DataFrame, score: str = "fraud_probability", label: str = LABEL) -> DataFrame:
    """Step-wise average precision: sum of recall increase times precision."""
    cum, _ = _with_rates(df, score, label)
    precision = F.col("pos_cum") / (F.col("pos_cum") + F.col("neg_cum"))
    agg = cum.agg(F.sum(F.col("pos") * precision).alias("_s"), F.sum("pos").alias("_p"))
    return agg.select(F.when(F.col("_p") > 0, F.col("_s") / F.col("_p")).cast("double").alias("average_precision"))


# Reference SQL (DuckDB dialect) over the raw ``payments`` and ``model_scores`` views.
_RATES = """, lab AS (SELECT fraud_probability AS s, isFraud AS y FROM sc WHERE isFraud IS NOT NULL AND fraud_probability IS NOT NULL),
g AS (SELECT s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg FROM lab GROUP BY s),
c AS (SELECT s, pos, neg, sum(pos) OVER (ORDER BY s DESC) AS pos_cum, sum(neg) OVER (ORDER BY s DESC) AS neg_cum FROM g),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM g)
"""

BINARY_METRICS_SQL = (
    SC_CTE
    + """, cm AS (
    SELECT count(*) FILTER (WHERE isFraud <> 1 AND predicted_fraud <> 1) AS tn,
           count(*) FILTER (WHERE isFraud <> 1 AND predicted_fraud = 1) AS fp,
           count(*) FILTER (WHERE isFraud = 1 AND predicted_fraud <> 1) AS fn,
           count(*) FILTER (WHERE isFraud = 1 AND predicted_fraud = 1) AS tp
    FROM sc WHERE isFraud IS NOT NULL)
SELECT tn, fp, fn, tp,
       round(CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END, 4) AS precision,
       round(CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END, 4) AS recall,
       round(CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END, 4) AS f1
FROM cm"""
)
ROC_AUC_SQL = (
    SC_CTE
    + _RATES
    + """SELECT CAST(P AS BIGINT) AS positives, CAST(N AS BIGINT) AS negatives,
       CASE WHEN P > 0 AND N > 0 THEN
           CAST((SELECT sum(pos * (2 * (N - neg_cum) + neg)) FROM c, tot) AS DOUBLE) / (CAST(P AS DOUBLE) * CAST(N AS DOUBLE) * 2.0)
       END AS roc_auc
FROM tot"""
)
ROC_CURVE_SQL = (
    SC_CTE
    + _RATES
    + """SELECT 'Infinity'::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL
SELECT s AS threshold, CAST(neg_cum AS DOUBLE) / (SELECT N FROM tot) AS fpr, CAST(pos_cum AS DOUBLE) / (SELECT P FROM tot) AS tpr
FROM c"""
)
PRECISION_RECALL_CURVE_SQL = (
    SC_CTE
    + _RATES
    + """SELECT s AS threshold, CAST(pos_cum AS DOUBLE) / CAST(pos_cum + neg_cum AS DOUBLE) AS precision,
       CAST(pos_cum AS DOUBLE) / (SELECT P FROM tot) AS recall
FROM c
UNION ALL
SELECT NULL::DOUBLE, 1.0::DOUBLE, 0.0::DOUBLE"""
)
AVERAGE_PRECISION_SQL = (
    SC_CTE
    + _RATES
    + """SELECT CASE WHEN sum(pos) > 0 THEN
           sum(pos * (CAST(pos_cum AS DOUBLE) / CAST(pos_cum + neg_cum AS DOUBLE))) / sum(pos) END AS average_precision
FROM c"""
)
CLASSIFICATION_REPORT_SQL = (
    SC_CTE
    + """, cm AS (
    SELECT CAST(count(*) FILTER (WHERE isFraud <> 1 AND predicted_fraud <> 1) AS DOUBLE) AS tn,
           CAST(count(*) FILTER (WHERE isFraud <> 1 AND predicted_fraud = 1) AS DOUBLE) AS fp,
           CAST(count(*) FILTER (WHERE isFraud = 1 AND predicted_fraud <> 1) AS DOUBLE) AS fn,
           CAST(count(*) FILTER (WHERE isFraud = 1 AND predicted_fraud = 1) AS DOUBLE) AS tp
    FROM sc WHERE isFraud IS NOT NULL),
m AS (
    SELECT *, tn + fp + fn + tp AS n, tp + fn AS s1, tn + fp AS s0,
           CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
           CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
           CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
           CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
           CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
           CASE WHEN 2 * tn + fn + fp = 0 THEN 0 ELSE 2 * tn / (2 * tn + fn + fp) END AS f0
    FROM cm)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM m
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM m
UNION ALL SELECT 'accuracy', NULL, NULL, (tn + tp) / n, CAST(n AS BIGINT) FROM m
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM m
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, CAST(n AS BIGINT) FROM m"""
)
