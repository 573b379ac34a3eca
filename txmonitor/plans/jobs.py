"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

These are the entry points a scheduler or notebook calls. A job reads the
input tables of the folder, reuses the shared derived tables of its
``Workspace`` and applies one operator. Jobs that publish tables (the cleaned
table, audits, scored table, star schema) write them to the table store.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmonitor import config, schema
from txmonitor.functions.columns import count_where, flag
from txmonitor.functions.stats import exact_quantile
from txmonitor.operators import (
    accounts,
    calibration,
    cleaning,
    drift,
    evaluation,
    explanations,
    features,
    flows,
    isolation,
    marts,
    model_store,
    modeling,
    monitoring,
    profiling,
    relations,
    retraining,
    scoring,
    tracing,
    tuning,
)
from txmonitor.plans.workspace import Workspace
from txmonitor.sources import ingest


def _ws(spark: SparkSession, data_dir: str) -> Workspace:
    return Workspace.of(spark, data_dir)


def _published(ws: Workspace, name: str, table: DataFrame) -> DataFrame:
    """``table``, published under ``name`` if the session names a folder for lasting tables."""
    if ws.lasting_dir is None:
        return table
    ws.publish({name: table})
    return ws.published().read(name)


# Cleaning and audits -----------------------------------------------------------


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL-side cleaning job producing the cleaned table ``tx``.

    Writes a working copy of the payment log first, then the null, sender and
    receiver balance audits and the duplicate counts, and finally ``tx``.
    """
    ws = _ws(spark, data_dir)
    store = ws.store
    copy = store.table("payments_copy", ws.payments)
    prepared = cleaning.prepared_rows(copy)
    store.table("audit_nulls", lambda: cleaning.null_audit(prepared))
    store.table("audit_sender_balance", lambda: cleaning.sender_balance_audit(prepared))
    store.table("audit_receiver_balance", lambda: cleaning.receiver_balance_audit(prepared))
    # One window pass gives every row its duplicate count and its rank in the key
    # group; the duplicate report and tx are both read from that table.
    ranked = store.table("duplicate_counts", lambda: cleaning.ranked_duplicates(cleaning.with_derived_columns(prepared)))
    return store.table("tx", lambda: ranked.filter(F.col("key_rank") == 1).select(*schema.TX_COLUMNS))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.null_audit(cleaning.prepared_rows(_ws(spark, data_dir).payments()))


def sender_balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.sender_balance_audit(cleaning.prepared_rows(_ws(spark, data_dir).payments()))


def receiver_balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.receiver_balance_audit(cleaning.prepared_rows(_ws(spark, data_dir).payments()))


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.duplicate_counts(cleaning.enriched_rows(_ws(spark, data_dir).payments()))


def type_domain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.type_domain_audit(_ws(spark, data_dir).payments())


def ingest_payment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed CSV lines of ``data_dir`` and load each file once, in whichever application it is seen first.

    Valid rows are appended with new ids, invalid lines quarantined with a
    reason and loaded file names recorded, all below the folder of lasting
    tables. Returns the valid payment rows of every file's first copy.
    """
    ws = _ws(spark, data_dir)
    parsed = ws.store.table("parsed_csv_lines", lambda: ingest.parse_lines(ws.csv_lines()))
    if ws.lasting_dir:
        files = ws.csv_lines().select("file_name").distinct()
        ingest.load_parsed_lines(spark, parsed, files, f"{ws.lasting_dir}/ingested", ws.payments())
    return parsed.filter(F.col("reason").isNull()).select(*ingest.OUTPUT_COLUMNS)


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accounting; published as ``load_profile`` where tables can be published."""
    ws = _ws(spark, data_dir)
    return _published(ws, "load_profile", ws.load_profile())


# Monitoring queries over tx --------------------------------------------------


def _over_tx(op):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return op(_ws(spark, data_dir).tx())

    job.__name__ = op.__name__
    job.__doc__ = op.__doc__
    return job


large_transactions = _over_tx(monitoring.large_transactions)
top_transactions = _over_tx(monitoring.top_transactions)
risky_type_counts = _over_tx(monitoring.risky_type_counts)
structuring = _over_tx(monitoring.structuring)
repeated_pairs = _over_tx(monitoring.repeated_pairs)
high_frequency_accounts = _over_tx(monitoring.high_frequency_accounts)
hourly_volume = _over_tx(monitoring.hourly_volume)
sender_mismatch = _over_tx(monitoring.sender_mismatch)
receiver_mismatch = _over_tx(monitoring.receiver_mismatch)
frequent_error_accounts = _over_tx(monitoring.frequent_error_accounts)
fraud_by_type = _over_tx(monitoring.fraud_by_type)
fraud_rate_by_type = _over_tx(monitoring.fraud_rate_by_type)
fraud_by_amount_band = _over_tx(monitoring.fraud_by_amount_band)
top_flows = _over_tx(monitoring.top_flows)
circular_transactions = _over_tx(monitoring.circular_transactions)
basic_risk_score = _over_tx(monitoring.basic_risk_score)
flag_risk_score = _over_tx(monitoring.flag_risk_score)
daily_volume = _over_tx(monitoring.daily_volume)
daily_fraud = _over_tx(monitoring.daily_fraud)
peak_fraud_steps = _over_tx(monitoring.peak_fraud_steps)
account_average = _over_tx(monitoring.account_average)
amount_spikes = _over_tx(monitoring.amount_spikes)
low_activity_accounts = _over_tx(monitoring.low_activity_accounts)
running_total = _over_tx(monitoring.running_total)
amount_rank = _over_tx(monitoring.amount_rank)
previous_amount = _over_tx(monitoring.previous_amount)
flag_vs_fraud = _over_tx(monitoring.flag_vs_fraud)
missed_fraud = _over_tx(monitoring.missed_fraud)
top_fraud_accounts = _over_tx(monitoring.top_fraud_accounts)
top_destinations = _over_tx(monitoring.top_destinations)
suspicious_sender_summary = _over_tx(monitoring.suspicious_sender_summary)
transfer_cashout_chains = _over_tx(monitoring.transfer_cashout_chains)
mule_accounts = _over_tx(monitoring.mule_accounts)
balance_continuity_breaks = _over_tx(monitoring.balance_continuity_breaks)
reactivated_accounts = _over_tx(accounts.reactivated_accounts)
account_behaviour_changes = _over_tx(accounts.account_behaviour_changes)
resent_payments = _over_tx(accounts.resent_payments)


def money_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of three to six payments that bring money back to its sender."""
    ws = _ws(spark, data_dir)
    return flows.money_cycles(ws.tx(), ws.store.table)


def peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senders by their distance from peers with similar payment behaviour, the most unusual first."""
    profiles = relations.sender_profiles(_ws(spark, data_dir).tx())
    return relations.peer_outliers(profiles).orderBy(F.desc("distance"), "nameOrig")


def new_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """New sender-receiver relations per week, from summaries that take in newly received payments only.

    The summaries are published as ``relation_summaries``, with the time up to which payments are in them. Payments
    received at that very time are read again, which changes nothing.
    """
    ws = _ws(spark, data_dir)
    payments = ws.payments()
    if ws.lasting_dir is None:
        return relations.new_counterparties(relations.week_summaries(payments))
    published = ws.published()
    received = payments.agg(F.max("received_at")).first()[0]
    if published.has("relation_summaries"):
        stored = published.read("relation_summaries")
        since = stored.agg(F.max("read_until")).first()[0]
        new = payments if since is None else payments.filter(F.col("received_at") >= F.lit(since))
        summaries = relations.merge_summaries(stored.drop("read_until"), relations.week_summaries(new))
    else:
        summaries = relations.week_summaries(payments)
    summaries = _published(ws, "relation_summaries", summaries.withColumn("read_until", F.lit(received).cast("timestamp")))
    return relations.new_counterparties(summaries.drop("read_until"))


def fraud_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts by how strongly payments connect them to known frauds, the most exposed first."""
    ws = _ws(spark, data_dir)
    return flows.fraud_exposure(ws.tx(), ws.store.table).orderBy(F.desc("exposure"), "account")


# Current scores and the scored table -------------------------------------------


def merge_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the score log into the published table ``current_scores`` and return it."""
    ws = _ws(spark, data_dir)
    if ws.lasting_dir is None:
        return ws.cur()
    published = ws.published()
    if published.has("current_scores"):
        stored = published.read("current_scores").join(ws.payments().select("txn_id"), "txn_id", "left_semi")
        merged = scoring.merge_latest_scores(ws.model_scores(), ws.payments(), stored)
    else:
        merged = ws.cur()
    return _published(ws, "current_scores", merged)


def blend_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored table ``sc`` (written to the store)."""
    return _ws(spark, data_dir).sc()


def anomaly_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).anomaly_flags().select("txn_id", "anomaly_score", "anomaly_flag")


def _over_sc(op):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return op(_ws(spark, data_dir).sc())

    job.__name__ = op.__name__
    job.__doc__ = op.__doc__
    return job


binary_metrics = _over_sc(evaluation.binary_metrics)
classification_report = _over_sc(evaluation.classification_report)
roc_curve = _over_sc(evaluation.roc_curve)
roc_auc = _over_sc(evaluation.roc_auc)
approx_roc_auc = _over_sc(evaluation.approx_roc_auc)
precision_recall_curve = _over_sc(evaluation.precision_recall_curve)
average_precision = _over_sc(evaluation.average_precision)
top_risk = _over_sc(scoring.top_risk)
type_risk_summary = _over_sc(scoring.type_risk_summary)
alert_error_trend = _over_sc(scoring.alert_error_trend)
risk_level_distribution = _over_sc(scoring.risk_level_distribution)
dim_transaction_type = _over_sc(marts.dim_transaction_type)
dim_date = _over_sc(marts.dim_date)
type_fraud_report = _over_sc(marts.type_fraud_report)
dashboard_measures = _over_sc(marts.dashboard_measures)
qa_sample = _over_sc(marts.qa_sample)
dim_customer_origin = _over_sc(marts.dim_customer_origin)
dim_customer_destination = _over_sc(marts.dim_customer_destination)


def dim_risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk tiers with their bounds, action and review deadline, and how many scored payments each has."""
    return scoring.dim_risk_level(spark).join(risk_level_distribution(spark, data_dir).drop("risk_order"), F.col("risk_level_key") == F.col("risk_level")).drop("risk_level")


def alert_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review queue of High and Critical payments, published for analysts as ``alert_queue``; highest risk first."""
    ws = _ws(spark, data_dir)
    queue = _published(ws, "alert_queue", marts.alert_queue(ws.sc()))
    return queue.orderBy(F.desc("risk_score"), "txn_id")


def investigation_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts grouped into cases by shared money flows, published for the investigation tracker."""
    ws = _ws(spark, data_dir)
    return _published(ws, "investigation_cases", flows.investigation_cases(marts.alert_queue(ws.sc()), ws.store.table))


def explain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature raised or lowered the fraud probability of each alert, published as ``alert_reasons``."""
    ws = _ws(spark, data_dir)
    alerts = score_transactions(spark, data_dir).filter(F.col("risk_level").isin("High", "Critical"))
    rows = features.feature_matrix(alerts, ws.amount_cutoff(), ws.vocabulary(), ("txn_id", "fraud_probability"))
    scaled = modeling.standardize(rows.withColumn("to_scale", F.col("features")), *ws.scaler(), column="to_scale")
    leaves = explanations.forest_leaves(ws.forest_nodes())
    return _published(ws, "alert_reasons", explanations.explain(scaled, leaves, ws.feature_names()))


def calibrate_fraud_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud probabilities that match observed frequencies, next to the model's own.

    The calibration is saved for later runs (see ``Workspace.calibration``), and its errors on later outcomes are
    recorded.
    """
    ws = _ws(spark, data_dir)
    model, until = ws.calibration()
    if model is not None:
        known = calibration.outcomes(ws.sc())
        ws.store.record("calibration_quality", lambda: calibration.calibration_quality(known, model, until))
    return calibration.calibrate(ws.sc(), model)


def alert_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts opened per day and tier, with the review hours they require."""
    return marts.alert_backlog(_ws(spark, data_dir).sc())


def fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frauds per day over deduplicated payments, in day order."""
    return profiling.fraud_trend(_ws(spark, data_dir).px())


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 99-threshold sweep (written to the store)."""
    return _ws(spark, data_dir).sweep()


def tune_alert_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the cost-optimal threshold, publish the alert rules and the star schema."""
    ws = _ws(spark, data_dir)
    row = ws.tuned()
    ws.store.record("alert_rules", lambda: tuning.alert_rules_record(row))
    publish_star_schema(spark, data_dir)
    return spark.createDataFrame([tuple(row[c] for c in TUNED_COLUMNS)], TUNED_SCHEMA)


TUNED_COLUMNS = (
    "cost_fn",
    "cost_fp",
    "recommended_threshold",
    "recall",
    "precision",
    "f1",
    "alerts",
    "expected_cost",
    "frauds_caught",
    "frauds_missed",
    "false_alarms",
    "max_f1_threshold",
    "baseline_review_all",
    "baseline_ignore_all",
    "cost_saving_pct",
)
TUNED_SCHEMA = (
    "cost_fn double, cost_fp double, recommended_threshold double, recall double, precision double, f1 double, "
    "alerts bigint, expected_cost double, frauds_caught bigint, frauds_missed bigint, false_alarms bigint, "
    "max_f1_threshold double, baseline_review_all double, baseline_ignore_all double, cost_saving_pct double"
)


# Headline figures -----------------------------------------------------------------


def _scalar(df: DataFrame, column: str):
    row = df.first()
    return None if row is None else row[column]


def _r4(x):
    return None if x is None else round(float(x), 4)


def run_metrics(spark: SparkSession, data_dir: str) -> dict:
    """The run's headline figures, computed once and recorded in the store."""
    ws = _ws(spark, data_dir)

    def build() -> dict:
        sc = ws.sc()
        profile = ws.load_profile().first().asDict()
        bm = evaluation.binary_metrics(sc).first()
        rank = evaluation.ranking_metrics(sc).first()
        flags = ws.anomaly_flags().filter(F.col("isFraud").isNotNull())
        iso = evaluation.binary_metrics(flags, pred="anomaly_flag").first()
        alerts = scoring.alert_counts(sc).first()
        return {
            **{k: profile[k] for k in ("raw_rows", "clean_rows", "dup_removed", "fraud_count", "fraud_rate")},
            "rf_auc": _r4(rank["roc_auc"]),
            "rf_ap": _r4(rank["average_precision"]),
            "rf_precision": bm["precision"],
            "rf_recall": bm["recall"],
            "rf_f1": bm["f1"],
            "iso_auc": _r4(_scalar(evaluation.roc_auc(sc, score="anomaly_score_norm"), "roc_auc")),
            "iso_recall": iso["recall"],
            "high_risk_flagged": alerts["high_risk_flagged"],
            "critical_flagged": alerts["critical_flagged"],
        }

    return ws.store.record("run_metrics", build)


KPI_SUMMARY_ORDER = (
    "raw_rows",
    "clean_rows",
    "dup_removed",
    "fraud_count",
    "fraud_rate",
    "rf_auc",
    "rf_ap",
    "rf_precision",
    "rf_recall",
    "rf_f1",
    "iso_auc",
    "iso_recall",
    "high_risk_flagged",
    "critical_flagged",
)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen headline figures as (metric, value) rows; also written as JSON."""
    metrics = run_metrics(spark, data_dir)
    return marts.kpi_rows(spark, [(k, metrics[k]) for k in KPI_SUMMARY_ORDER])


def kpi_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten dashboard-card measures as (metric, value) rows."""
    ws = _ws(spark, data_dir)
    sc = ws.sc()
    metrics = run_metrics(spark, data_dir)
    tuned = ws.tuned()
    totals = sc.agg(
        F.count(F.lit(1)).alias("rows"),
        F.round(F.sum("amount").cast("double"), 2).alias("volume"),
        F.sum("isFraud").alias("frauds"),
        count_where(F.col("risk_level").isin("High", "Critical")).alias("high"),
    ).first()
    return marts.kpi_rows(
        spark,
        [
            ("Total Transactions", totals["rows"]),
            ("Total Volume USD", totals["volume"]),
            ("Fraud Detected", totals["frauds"]),
            ("Fraud Rate %", metrics["fraud_rate"]),
            ("High+Critical Flagged", totals["high"]),
            ("Model Recall", metrics["rf_recall"]),
            ("Model Precision", metrics["rf_precision"]),
            ("Model ROC AUC", metrics["rf_auc"]),
            ("Recommended Threshold", tuned["recommended_threshold"]),
            ("Expected Cost USD", tuned["expected_cost"]),
        ],
    )


# Star schema ----------------------------------------------------------------------


def fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return ws.store.table("fact_transactions", lambda: marts.fact_transactions(ws.sc()))


def publish_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact, the three dimensions and the KPI measures; return the fact."""
    ws = _ws(spark, data_dir)
    fact = fact_table(spark, data_dir)
    ws.store.table("dim_transaction_type", lambda: marts.dim_transaction_type(ws.sc()))
    ws.store.table("dim_risk_level", lambda: scoring.dim_risk_level(spark))
    ws.store.table("dim_date", lambda: marts.dim_date(ws.sc()))
    ws.store.table("kpi_measures", lambda: kpi_measures(spark, data_dir))
    return fact


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    sc = ws.sc()
    return marts.star_view(
        fact_table(spark, data_dir), marts.dim_transaction_type(sc), scoring.dim_risk_level(spark), marts.dim_date(sc)
    )


def fact_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return marts.fact_measures(fact_table(spark, data_dir), ws.tuned()["recommended_threshold"])


def dimension_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    sc = _ws(spark, data_dir).sc()
    return marts.dimension_labels(marts.dim_transaction_type(sc), marts.dim_date(sc))


def fact_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC, precision, recall and F1 of each model at its operating threshold."""
    ws = _ws(spark, data_dir)
    sc = ws.sc()
    threshold = ws.tuned()["recommended_threshold"]
    rf_pred = sc.withColumn("_pred", (F.col("fraud_probability") >= threshold).cast("int"))
    rf = evaluation.binary_metrics(rf_pred, pred="_pred").first()
    rf_auc = _scalar(evaluation.roc_auc(sc), "roc_auc")
    flags = ws.anomaly_flags().filter(F.col("isFraud").isNotNull() & F.col("anomaly_score").isNotNull())
    iso = evaluation.binary_metrics(flags, pred="anomaly_flag").first()
    iso_auc = _scalar(evaluation.roc_auc(flags, score="anomaly_score"), "roc_auc")
    rows = [
        ("random_forest", _r4(rf_auc), rf["precision"], rf["recall"], rf["f1"], float(threshold)),
        ("isolation_forest", _r4(iso_auc), iso["precision"], iso["recall"], iso["f1"], ws.anomaly_cutoff()),
    ]
    return spark.createDataFrame(
        rows, "model string, roc_auc double, precision double, recall double, f1 double, threshold double"
    )


# Profiles of px ----------------------------------------------------------------------


def _over_px(op):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return op(_ws(spark, data_dir).px())

    job.__name__ = op.__name__
    job.__doc__ = op.__doc__
    return job


class_distribution = _over_px(profiling.class_distribution)
type_distribution = _over_px(profiling.type_distribution)
ranked_fraud_rate = _over_px(profiling.ranked_fraud_rate)
amount_histogram = _over_px(profiling.amount_histogram)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return profiling.correlation_matrix(ws.px(), ws.amount_cutoff())


# Features and models ------------------------------------------------------------------


def high_amount_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 99th-percentile amount cut-off and the count of payments above it."""
    ws = _ws(spark, data_dir)
    return features._cutoff_row(ws.px(), ws.amount_cutoff())


def approx_high_amount_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based 99th-percentile cut-off for inputs too large for the exact one."""
    return features.approx_high_amount_quantile(_ws(spark, data_dir).px())[1]


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).features()


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).split()


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).weights()


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised features of every deduplicated payment; ``split`` is NULL for payments without a label."""
    return _ws(spark, data_dir).scaled_all().select("txn_id", "split", "scaled")


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly score of every deduplicated payment, labelled or not (fitted trees are saved)."""
    return _ws(spark, data_dir).isolation_scores().select("txn_id", "anomaly_score")


def held_out_quality(forest: DataFrame, anomalies: DataFrame, fraud_share: float) -> dict:
    """Quality of both models on their test rows.

    ``forest`` (fraud_probability) and ``anomalies`` (anomaly_score) have one row per labelled payment with isFraud
    and split. An anomaly is flagged above the quantile of training scores that leaves ``fraud_share`` above it.
    """
    held_out = F.col("split") == "test"
    rf = forest.filter(held_out).withColumn("_pred", (F.col("fraud_probability") >= 0.5).cast("int")).persist()
    counts = rf.agg(F.count(F.lit(1)).alias("rows"), count_where(F.col("isFraud") == 1).alias("frauds")).first()
    rf_metrics = evaluation.binary_metrics(rf, pred="_pred").first()
    rf_rank = evaluation.ranking_metrics(rf).first()
    rf.unpersist()
    cutoff = exact_quantile(anomalies.filter(F.col("split") == "train"), "anomaly_score", 1.0 - fraud_share)
    iso = anomalies.filter(held_out).withColumn("_flag", flag(F.col("anomaly_score") > F.lit(cutoff))).persist()
    iso_metrics = evaluation.binary_metrics(iso, pred="_flag").first()
    iso_auc = _scalar(evaluation.roc_auc(iso, score="anomaly_score"), "roc_auc")
    iso.unpersist()
    tested = {"test_rows": counts["rows"], "test_frauds": counts["frauds"]}
    return {
        "random_forest": tested
        | {"roc_auc": rf_rank["roc_auc"], "average_precision": _r4(rf_rank["average_precision"])}
        | {name: rf_metrics[name] for name in ("precision", "recall", "f1")},
        "isolation_forest": tested
        | {"roc_auc": iso_auc, "average_precision": None, "precision": None, "recall": iso_metrics["recall"], "f1": None}
        | {"anomaly_cutoff": cutoff},
    }


def fraud_share(labelled: DataFrame) -> float:
    return labelled.agg(F.avg((F.col("isFraud") == 1).cast("double"))).first()[0] or 0.0


def model_quality(spark: SparkSession, data_dir: str) -> dict:
    """Held-out quality of both models, computed once and recorded with the models."""
    ws = _ws(spark, data_dir)
    return ws.store.record(
        "model_quality",
        lambda: held_out_quality(
            ws.forest_probabilities(), ws.isolation_scores().select("isFraud", "split", "anomaly_score"), fraud_share(ws.px())
        ),
    )


QUALITY_COLUMNS = ("test_rows", "test_frauds", "roc_auc", "average_precision", "precision", "recall", "f1")


def train_fraud_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both fraud models and report their held-out quality, one row per model.

    Both models are saved with the scaler, the feature order and all else that scoring needs (see
    ``Workspace.models``); the quality record and the feature importances are written too.
    """
    ws = _ws(spark, data_dir)
    ws.scaled_all()
    # The random forest leaves executors idle while the driver chooses splits
    # between levels; fitting and scoring the isolation forest from a second
    # thread fills those gaps (Spark runs jobs from both threads concurrently).
    with ThreadPoolExecutor(max_workers=2) as pool:
        forest = pool.submit(ws.random_forest)
        isolation_scores = pool.submit(lambda: ws.isolation_scores().count())
        forest.result()
        isolation_scores.result()
    ws.models()
    ws.store.table("feature_importance", lambda: feature_importance(spark, data_dir))
    quality = model_quality(spark, data_dir)
    rows = [(name, *[quality[name][c] for c in QUALITY_COLUMNS]) for name in ("random_forest", "isolation_forest")]
    return spark.createDataFrame(
        rows,
        "model string, test_rows bigint, test_frauds bigint, roc_auc double, average_precision double, "
        "precision double, recall double, f1 double",
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of every feature of the trained random forest."""
    ws = _ws(spark, data_dir)
    return modeling.feature_importance(ws.random_forest(), ws.feature_names(), spark)


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every px payment with the trained models; write the scored table and top risks."""
    ws = _ws(spark, data_dir)
    ws.scaled_all()  # both threads read it
    with ThreadPoolExecutor(max_workers=2) as pool:
        forest = pool.submit(ws.random_forest)
        anomalies = pool.submit(lambda: ws.isolation_scores().count())
        forest.result()
        anomalies.result()
    scored = ws.model_scored()
    ws.store.table("model_top_risk", lambda: scoring.top_risk(scored))
    ws.store.record("model_alert_counts", lambda: scoring.alert_counts(scored).first().asDict())
    return scored


def score_new_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the payments of newly landed files with the saved models; the scored rows are written as a table.

    Repeated rows keep their lowest ``line_id``. No model is trained unless none was ever saved for the payments.
    """
    ws = _ws(spark, data_dir)

    def build():
        landed = ingest_payment_files(spark, data_dir)
        rows = landed.groupBy(*config.PAYLOAD_COLUMNS).agg(F.min("line_id").alias("line_id"))
        return model_store.score_payments(ws.models(), rows).select("line_id", *schema.SCORED_COLUMNS[1:])

    return ws.store.table("new_payments_scored", build)


def validate_out_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of both fraud models when they learn from the earlier payments and are tested on all later ones.

    The earliest steps that hold three quarters of the payments train. Everything learned comes from them: amount
    cut-off, type indicators, scaling, class weights and the share of frauds behind the anomaly flag.
    """
    ws = _ws(spark, data_dir)
    known = ws.px().filter(F.col("isFraud").isNotNull() & F.col("step").isNotNull())
    until = modeling.split_step(known, 1 - config.MODEL.test_share)
    if until is None:
        return spark.createDataFrame([], OUT_OF_TIME_SCHEMA)
    train = known.filter(F.col("step") <= until)
    cutoff, types = exact_quantile(train, "amount", config.MODEL.high_amount_quantile), features.type_vocabulary(train)
    role = F.when(F.col("step") <= until, "train").otherwise("test").alias("split")
    rows = features.feature_matrix(known.select("*", role), cutoff, types, ("txn_id", "isFraud", "split"))
    learned_from = F.col("split") == "train"
    means, sds = modeling.scaler_statistics(rows.filter(learned_from))
    scaled = ws.store.table("out_of_time_features", lambda: modeling.standardize(rows, means, sds))
    nodes = ws.store.table("out_of_time_trees", lambda: isolation.fit_isolation_forest(scaled.filter(learned_from)))
    forest = modeling.fit_forest_in_parts(scaled.filter(learned_from), len(features.feature_names(types)))
    anomalies = ws.store.table("out_of_time_anomalies", lambda: isolation.score_isolation_forest(nodes, scaled))
    probabilities = modeling.fraud_probability(forest, scaled.filter(~learned_from))
    quality = held_out_quality(probabilities, anomalies, fraud_share(train))
    train_rows = train.count()
    found = [
        (name, until, train_rows, *[quality[name][c] for c in QUALITY_COLUMNS])
        for name in ("random_forest", "isolation_forest")
    ]
    return spark.createDataFrame(found, OUT_OF_TIME_SCHEMA)


OUT_OF_TIME_SCHEMA = (
    "model string, train_until_step int, train_rows bigint, test_rows bigint, test_frauds bigint, roc_auc double, "
    "average_precision double, precision double, recall double, f1 double"
)


def retrain_fraud_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's comparison of the fraud model in use with one retrained on all earlier weeks.

    The comparisons are kept, and the model in use after the last week is saved below ``weekly_forest`` in the folder
    of lasting tables, where there is one.
    """
    ws = _ws(spark, data_dir)

    def compare() -> DataFrame:
        compared, model = retraining.retrain_weekly(ws.px())
        if model is not None and ws.lasting_dir:
            retraining.save_forest(spark, model, f"{ws.lasting_dir}/weekly_forest/{ws.store.key}")
        return compared

    return ws.store.table("model_comparisons", compare)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature's distribution has moved from the first week, week by week."""
    ws = _ws(spark, data_dir)
    rows = features.feature_matrix(ws.px(), ws.amount_cutoff(), ws.vocabulary(), ("step",))
    return drift.feature_drift(rows, ws.feature_names())


def recalibrate_alert_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's alert threshold, chosen from the weeks before it, and what it cost against the initial one."""
    return tuning.recalibrate_alert_threshold(_ws(spark, data_dir).sc())


def trace_fraud_proceeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account that money from a known fraud could have reached."""
    ws = _ws(spark, data_dir)
    return tracing.trace_fraud_proceeds(ws.tx(), ws.store.table)


def publish_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tables that dashboards read, all at once, and return how many rows each has.

    Later applications read them by name: ``Workspace.of(spark, data_dir).published().read("scored_transactions")``.
    """
    ws = _ws(spark, data_dir)
    sc = ws.sc()
    reports = {
        "scored_transactions": sc,
        "top_high_risk_transactions": scoring.top_risk(sc),
        "threshold_sweep": ws.sweep(),
        "fact_transactions": fact_table(spark, data_dir),
        "dim_transaction_type": marts.dim_transaction_type(sc),
        "dim_risk_level": scoring.dim_risk_level(spark),
        "dim_date": marts.dim_date(sc),
        "kpi_measures": kpi_measures(spark, data_dir),
        "metrics": kpi_summary(spark, data_dir),
        "alert_rules": tune_alert_threshold(spark, data_dir),
    }
    ws.publish(reports)
    published = ws.published()
    counts = [(name, published.read(name).count()) for name in reports]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
