"""Cost-based choice of the alert threshold.

``threshold_sweep`` evaluates 99 thresholds in one pass over the scored rows:
each row is tagged with the number of grid thresholds at or below its
probability, rows are counted per (tag, label) into at most 200 groups, and
the confusion counts of every threshold are running sums over that small
table. The naive form, one filter and count per threshold, would scan the
table 99 times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txmonitor import config
from txmonitor.config import RISK, RiskSettings
from txmonitor.functions.columns import count_where, grid_index, ratio_or_zero, step_week
from txmonitor.operators.scoring import SC_CTE


def threshold_sweep(sc: DataFrame, settings: RiskSettings = RISK, score: str = "fraud_probability") -> DataFrame:
    """Confusion counts, precision, recall, F1 and expected cost per grid threshold."""
    y, p = F.col("isFraud"), F.col(score)
    rows = sc.filter(y.isNotNull() & p.isNotNull() & ~F.isnan(score))
    counts = rows.groupBy(grid_index(p).alias("k")).agg(
        count_where(y == 1).alias("pos"), count_where(y != 1).alias("neg")
    )
    spark = sc.sparkSession
    grid = spark.range(0, config.GRID_POINTS + 1).select(F.col("id").cast("int").alias("k"))
    # At most 100 rows: a single ordered window over them is cheap.
    above = Window.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cum = (
        grid.join(counts, "k", "left")
        .fillna(0, ["pos", "neg"])
        .select(
            "k",
            F.sum("pos").over(above).alias("tp"),
            F.sum("neg").over(above).alias("fp"),
            F.sum("pos").over(everything).alias("P"),
            F.sum("neg").over(everything).alias("N"),
        )
        .filter(F.col("k") >= 1)
    )
    i = (F.col("k") - 1).cast("double")
    threshold = F.lit(config.GRID_START) + i * F.lit(config.GRID_STEP)
    tp, fp = F.col("tp"), F.col("fp")
    fn, tn = F.col("P") - tp, F.col("N") - fp
    return cum.select(
        F.round(threshold, 3).alias("threshold"),
        tp.cast("bigint").alias("tp"),
        fp.cast("bigint").alias("fp"),
        fn.cast("bigint").alias("fn"),
        tn.cast("bigint").alias("tn"),
        (tp + fp).cast("bigint").alias("alerts"),
        F.round(ratio_or_zero(tp, tp + fp), 4).alias("precision"),
        F.round(ratio_or_zero(tp, tp + fn), 4).alias("recall"),
        F.round(ratio_or_zero(2 * tp, 2 * tp + fp + fn), 4).alias("f1"),
        F.round(fn * F.lit(settings.cost_missed_fraud) + fp * F.lit(settings.cost_false_alarm), 2)
        .cast("double")
        .alias("expected_cost"),
    )


def baseline_costs(sc: DataFrame, settings: RiskSettings = RISK, score: str = "fraud_probability") -> DataFrame:
    """Cost of reviewing every payment and of ignoring every fraud."""
    y, p = F.col("isFraud"), F.col(score)
    rows = sc.filter(y.isNotNull() & p.isNotNull() & ~F.isnan(score))
    return rows.agg(
        (F.count(F.lit(1)) * F.lit(settings.cost_false_alarm)).cast("double").alias("baseline_review_all"),
        (count_where(y == 1) * F.lit(settings.cost_missed_fraud)).cast("double").alias("baseline_ignore_all"),
    )


def tune_alert_threshold(sc: DataFrame, sweep: DataFrame | None = None, settings: RiskSettings = RISK) -> DataFrame:
    """The alert-rules record: cost-optimal threshold, its metrics and baselines.

    The recommended row has the least expected cost and the max-F1 row the
    greatest rounded F1, the lowest threshold winning ties in both. Both are
    picked with ``min_by`` over the 99-row sweep.
    """
    sweep = sweep if sweep is not None else threshold_sweep(sc, settings)
    picks = sweep.agg(
        F.min_by(F.struct(*sweep.columns), F.struct("expected_cost", "threshold")).alias("best"),
        F.min_by("threshold", F.struct(-F.col("f1"), F.col("threshold"))).alias("max_f1_threshold"),
    )
    base = baseline_costs(sc, settings)
    best = picks.first()
    costs = base.first()
    b = best["best"]
    ignore_all = costs["baseline_ignore_all"]
    saving = round((1 - b["expected_cost"] / max(ignore_all, 1.0)) * 100, 1)
    record = [
        (
            float(settings.cost_missed_fraud),
            float(settings.cost_false_alarm),
            float(b["threshold"]),
            float(b["recall"]),
            float(b["precision"]),
            float(b["f1"]),
            int(b["alerts"]),
            float(b["expected_cost"]),
            int(b["tp"]),
            int(b["fn"]),
            int(b["fp"]),
            float(best["max_f1_threshold"]),
            float(costs["baseline_review_all"]),
            float(ignore_all),
            float(saving),
        )
    ]
    return sc.sparkSession.createDataFrame(
        record,
        "cost_fn double, cost_fp double, recommended_threshold double, recall double, precision double, f1 double, "
        "alerts bigint, expected_cost double, frauds_caught bigint, frauds_missed bigint, false_alarms bigint, "
        "max_f1_threshold double, baseline_review_all double, baseline_ignore_all double, cost_saving_pct double",
    )


def recalibrate_alert_threshold(sc: DataFrame, settings: RiskSettings = RISK) -> DataFrame:
    """Per week: the threshold that was cheapest over all earlier weeks, and what it cost in this one.

    The first week uses the initial threshold. ``initial_cost`` is the week's cost had it used that one too. Rows
    without a step, label or probability are left out. The scored rows are read once; the rest works on 99 rows a week.
    """
    y, p, i = F.col("isFraud"), F.col("fraud_probability"), F.col("i")
    rows = sc.filter(y.isNotNull() & p.isNotNull() & ~F.isnan(p) & F.col("step").isNotNull())
    counts = rows.groupBy(step_week().alias("week"), grid_index(p).alias("k")).agg(
        count_where(y == 1).alias("pos"), count_where(y != 1).alias("neg")
    )
    # Threshold i is at or below a probability that has more than i thresholds at or below it.
    alert = F.col("k") > i
    outcomes = (
        counts.select("*", F.explode(F.sequence(F.lit(0), F.lit(config.GRID_POINTS - 1))).alias("i"))
        .groupBy("week", "i")
        .agg(
            F.sum(F.when(alert, F.col("pos")).otherwise(0)).alias("frauds_caught"),
            F.sum(F.when(alert, 0).otherwise(F.col("pos"))).alias("frauds_missed"),
            F.sum(F.when(alert, F.col("neg")).otherwise(0)).alias("false_alarms"),
        )
        .withColumn(
            "cost",
            F.col("frauds_missed") * F.lit(settings.cost_missed_fraud)
            + F.col("false_alarms") * F.lit(settings.cost_false_alarm),
        )
    )
    earlier = Window.partitionBy("i").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    initial = i == config.INITIAL_THRESHOLD
    # Without earlier weeks, only the initial threshold counts as free of cost.
    past_cost = F.coalesce(F.sum("cost").over(earlier), F.when(initial, 0.0).otherwise(1.0))
    chosen = (
        outcomes.withColumn("past_cost", past_cost)
        .groupBy("week")
        .agg(
            F.min_by(F.struct("i", "frauds_caught", "frauds_missed", "false_alarms", "cost"), F.struct("past_cost", "i")).alias("best"),
            F.max(F.when(initial, F.col("cost"))).alias("initial_cost"),
        )
    )
    threshold = F.lit(config.GRID_START) + F.col("best.i").cast("double") * F.lit(config.GRID_STEP)
    return chosen.select(
        "week",
        F.round(threshold, 3).alias("threshold"),
        "best.frauds_caught",
        "best.frauds_missed",
        "best.false_alarms",
        F.col("best.cost").alias("expected_cost"),
        "initial_cost",
    )


def alert_rules_record(tuned_row) -> dict:
    """The published alert-rules document with the four tier actions."""
    r = tuned_row
    return {
        "cost_assumptions": {"missed_fraud_FN_usd": r["cost_fn"], "false_alarm_FP_usd": r["cost_fp"]},
        "recommended_threshold": r["recommended_threshold"],
        "at_recommended": {
            "recall": r["recall"],
            "precision": r["precision"],
            "f1": r["f1"],
            "alerts_per_period": r["alerts"],
            "expected_cost_usd": r["expected_cost"],
            "frauds_caught": r["frauds_caught"],
            "frauds_missed": r["frauds_missed"],
            "false_alarms": r["false_alarms"],
        },
        "max_f1_threshold": r["max_f1_threshold"],
        "baseline_cost_review_everything": r["baseline_review_all"],
        "baseline_cost_ignore_everything": r["baseline_ignore_all"],
        "cost_saving_vs_ignore_pct": r["cost_saving_pct"],
        "kpi_alert_tiers": dict(config.TIER_ALERT_RULES),
    }


def _grid_values_sql() -> str:
    return ", ".join(f"({i}, CAST({t!r} AS DOUBLE))" for i, t in enumerate(config.grid_thresholds()))


# Reference SQL (DuckDB dialect): the same 99 double thresholds, compared row by row.
SWEEP_CTES = f""", grid AS (SELECT * FROM (VALUES {_grid_values_sql()}) g(i, t)),
lab AS (SELECT fraud_probability AS p, isFraud AS y FROM sc WHERE fraud_probability IS NOT NULL AND isFraud IS NOT NULL),
cm AS (
    SELECT g.t,
           count(*) FILTER (WHERE l.p >= g.t AND l.y = 1) AS tp,
           count(*) FILTER (WHERE l.p >= g.t AND l.y <> 1) AS fp,
           count(*) FILTER (WHERE l.p < g.t AND l.y = 1) AS fn,
           count(*) FILTER (WHERE l.p < g.t AND l.y <> 1) AS tn
    FROM grid g, lab l GROUP BY g.t),
sweep AS (
    SELECT round(t, 3) AS threshold, tp, fp, fn, tn, tp + fp AS alerts,
           round(CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END, 4) AS precision,
           round(CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END, 4) AS recall,
           round(CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END, 4) AS f1,
           CAST(500 * fn + 8 * fp AS DOUBLE) AS expected_cost
    FROM cm),
best AS (SELECT * FROM sweep ORDER BY expected_cost, threshold LIMIT 1),
best_f1 AS (SELECT threshold FROM sweep ORDER BY f1 DESC, threshold LIMIT 1),
base AS (
    SELECT CAST(count(*) * 8 AS DOUBLE) AS review_all, CAST(count(*) FILTER (WHERE y = 1) * 500 AS DOUBLE) AS ignore_all
    FROM lab)
"""

THRESHOLD_SWEEP_SQL = SC_CTE + SWEEP_CTES + "SELECT * FROM sweep"

TUNE_ALERT_THRESHOLD_SQL = (
    SC_CTE
    + SWEEP_CTES
    + """SELECT CAST(500 AS DOUBLE) AS cost_fn, CAST(8 AS DOUBLE) AS cost_fp, b.threshold AS recommended_threshold,
       b.recall, b.precision, b.f1, b.alerts, b.expected_cost, b.tp AS frauds_caught, b.fn AS frauds_missed,
       b.fp AS false_alarms, m.threshold AS max_f1_threshold, base.review_all AS baseline_review_all,
       base.ignore_all AS baseline_ignore_all,
       round((1 - b.expected_cost / greatest(base.ignore_all, 1.0)) * 100, 1) AS cost_saving_pct
FROM best b, best_f1 m, base"""
)

RECALIBRATE_ALERT_THRESHOLD_SQL = SC_CTE + f""", grid AS (SELECT * FROM (VALUES {_grid_values_sql()}) g(i, t)),
rows AS (
    SELECT CAST((step // 24) // 7 + 1 AS INTEGER) AS week, fraud_probability AS p, isFraud AS y FROM sc
    WHERE step IS NOT NULL AND fraud_probability IS NOT NULL AND isFraud IS NOT NULL),
cm AS (
    SELECT week, i, t,
           count(*) FILTER (WHERE p >= t AND y = 1) AS caught,
           count(*) FILTER (WHERE p < t AND y = 1) AS missed,
           count(*) FILTER (WHERE p >= t AND y <> 1) AS alarms
    FROM rows, grid GROUP BY ALL),
past AS (
    SELECT w.week, c.i, sum(500 * c.missed + 8 * c.alarms) AS cost
    FROM (SELECT DISTINCT week FROM rows) w JOIN cm c ON c.week < w.week GROUP BY ALL),
choice AS (SELECT week, i FROM past QUALIFY row_number() OVER (PARTITION BY week ORDER BY cost, i) = 1
           UNION ALL SELECT min(week), {config.INITIAL_THRESHOLD} FROM rows HAVING count(*) > 0)
SELECT a.week, round(a.t, 3) AS threshold, a.caught AS frauds_caught, a.missed AS frauds_missed, a.alarms AS false_alarms,
       CAST(500 * a.missed + 8 * a.alarms AS DOUBLE) AS expected_cost, CAST(500 * b.missed + 8 * b.alarms AS DOUBLE) AS initial_cost
FROM choice JOIN cm a USING (week, i) JOIN cm b ON b.week = a.week AND b.i = {config.INITIAL_THRESHOLD}"""
