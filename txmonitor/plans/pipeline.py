"""Command-line runner: execute monitoring jobs on a data folder and write the results.

    python -m txmonitor.plans.pipeline --data s3://bucket/payments --out s3://bucket/reports \\
        [--jobs clean_transactions,structuring,score_transactions]

Jobs run in dependency-friendly order: cleaning first, then monitoring,
scores, models, tuning and marts; shared tables are built once in the table
store and reused. Each result is written as Parquet under ``--out/<job>``.
"""

from __future__ import annotations

import argparse
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txmonitor.plans import jobs
from txmonitor.session import build_session

# Order in which a full run executes the jobs.
ORDER = (
    "clean_transactions",
    "null_audit",
    "sender_balance_audit",
    "receiver_balance_audit",
    "duplicate_counts",
    "type_domain_audit",
    "load_profile",
    "large_transactions",
    "top_transactions",
    "risky_type_counts",
    "structuring",
    "repeated_pairs",
    "high_frequency_accounts",
    "hourly_volume",
    "sender_mismatch",
    "receiver_mismatch",
    "frequent_error_accounts",
    "fraud_by_type",
    "fraud_rate_by_type",
    "fraud_by_amount_band",
    "top_flows",
    "circular_transactions",
    "basic_risk_score",
    "flag_risk_score",
    "daily_volume",
    "daily_fraud",
    "peak_fraud_steps",
    "account_average",
    "amount_spikes",
    "low_activity_accounts",
    "running_total",
    "amount_rank",
    "previous_amount",
    "flag_vs_fraud",
    "missed_fraud",
    "top_fraud_accounts",
    "top_destinations",
    "suspicious_sender_summary",
    "transfer_cashout_chains",
    "mule_accounts",
    "balance_continuity_breaks",
    "reactivated_accounts",
    "account_behaviour_changes",
    "resent_payments",
    "money_cycles",
    "fraud_exposure",
    "peer_outliers",
    "new_counterparties",
    "class_distribution",
    "type_distribution",
    "ranked_fraud_rate",
    "amount_histogram",
    "correlation_matrix",
    "high_amount_quantile",
    "approx_high_amount_quantile",
    "feature_matrix",
    "stratified_split",
    "balanced_weights",
    "standardize_features",
    "train_fraud_models",
    "feature_importance",
    "isolation_forest_scores",
    "score_transactions",
    "explain_alerts",
    "merge_latest_scores",
    "blend_risk_scores",
    "anomaly_flag",
    "binary_metrics",
    "classification_report",
    "roc_curve",
    "roc_auc",
    "approx_roc_auc",
    "precision_recall_curve",
    "average_precision",
    "top_risk",
    "type_risk_summary",
    "alert_error_trend",
    "calibrate_fraud_probabilities",
    "risk_level_distribution",
    "threshold_sweep",
    "tune_alert_threshold",
    "publish_star_schema",
    "dim_transaction_type",
    "dim_date",
    "kpi_summary",
    "kpi_measures",
    "star_view",
    "fact_measures",
    "type_fraud_report",
    "dashboard_measures",
    "alert_queue",
    "investigation_cases",
    "qa_sample",
    "dim_customer_origin",
    "dim_customer_destination",
    "fact_model_metrics",
    "dimension_labels",
    "ingest_payment_files",
    "score_new_payments",
    "validate_out_of_time",
    "feature_drift",
    "recalibrate_alert_threshold",
    "trace_fraud_proceeds",
    "publish_report_tables",
)


def job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    return getattr(jobs, name)


def run(spark: SparkSession, data_dir: str, out_dir: str, names: list[str] | None = None) -> dict[str, float]:
    """Run ``names`` (default: every job) and write each result; returns seconds per job."""
    seconds: dict[str, float] = {}
    for name in names or list(ORDER):
        start = time.perf_counter()
        job(name)(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")
        seconds[name] = round(time.perf_counter() - start, 3)
    return seconds


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder holding payments, model_scores, payment_csv_lines")
    parser.add_argument("--out", required=True, help="folder for the job results")
    parser.add_argument("--jobs", default="", help="comma-separated job names (default: all)")
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    names = [n for n in args.jobs.split(",") if n] or None
    for name, secs in run(spark, args.data, args.out, names).items():
        print(f"{name}\t{secs:.1f}s")


if __name__ == "__main__":
    main()
