"""Continuous loading and alerting with Structured Streaming.

Every job reads its sources with ``readStream``, and calling it again goes on
behind the last completed batch. What a job must remember lies in Spark's state
store, or in the loaded table itself for the incremental load:

- the lateness-bounded jobs remember the duplicate keys of the days that are
  still open; a watermark removes them once their day accepts no more payments;
- fraud alerts remember one row per payment (its current score) and one per
  group of equal payments (the copy that counts). There is no lateness limit for
  them, so this state grows with the payments, on the executors' disks.

A batch's outputs are written under a folder named by its epoch id with
overwrite semantics. When Spark replays an epoch after a failure, the replay
rewrites the same folders from the same input and state, so a stop and restart
at any point yields the same final tables as one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from txmonitor import config, schema
from txmonitor.functions.columns import count_where, nan_to_null, step_day
from txmonitor.operators import cleaning
from txmonitor.plans.store import path_exists

LATE_AFTER_HOURS = 71  # hours after the start of a step day: its last step ends at +24h, plus 48h
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _epoch_micros(ts: str) -> int:
    moment = dt.datetime.fromisoformat(ts).replace(tzinfo=dt.timezone.utc)
    return int(moment.timestamp()) * 1_000_000


def lateness_deadline_micros(step: str = "step") -> F.Column:
    """Arrival deadline of a payment's step day, in microseconds since the epoch."""
    day = F.expr(f"`{step}` div {config.HOURS_PER_DAY}")
    return F.lit(_epoch_micros(config.STEP_ONE_START)) + (day * 24 + LATE_AFTER_HOURS) * F.lit(3_600_000_000)


def on_time(df: DataFrame) -> DataFrame:
    """Rows with a step that arrived no later than 48 hours after their day ended."""
    return df.filter(F.col("step").isNotNull() & (F.unix_micros("received_at") <= lateness_deadline_micros()))


def _file_stream(spark: SparkSession, source_dir: str, columns: T.StructType, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(columns)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )


def payment_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Arriving payment files, in subfolders too, as a stream, oldest file first."""
    return _file_stream(spark, source_dir, schema.PAYMENTS, files_per_batch)


def score_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Arriving files of the score log, in subfolders too, as a stream, oldest file first."""
    return _file_stream(spark, source_dir, schema.MODEL_SCORES, files_per_batch)


ACCEPTED = T.StructType(
    [f for f in schema.PAYMENTS.fields if f.name in schema.ROW_COLUMNS or f.name == "received_at"]
    + [
        T.StructField("balance_error", schema.MONEY),
        T.StructField("dest_balance_error", schema.MONEY),
        T.StructField("high_amount_flag", T.IntegerType()),
        T.StructField("suspicious_type_flag", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("epoch", T.LongType()),
    ]
)


def _read_before(spark: SparkSession, path: str, epoch: int, days: list | None = None) -> DataFrame | None:
    """Accepted rows written by earlier epochs, limited to ``days``."""
    if not path_exists(spark, path):
        return None
    df = spark.read.schema(ACCEPTED).parquet(path).filter(F.col("epoch") < epoch)
    if days is not None:
        known = [d for d in days if d is not None]
        wanted = F.col("day").isin(known) if known else F.lit(False)
        if None in days:
            wanted = wanted | F.col("day").isNull()
        df = df.filter(wanted)
    return df.drop("epoch")


def _key_anti_join(rows: DataFrame, seen: DataFrame | None, keys=config.DUPLICATE_KEY) -> DataFrame:
    if seen is None:
        return rows
    seen = seen.select(*[F.col(k).alias(f"_s_{k}") for k in keys])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_s_{k}"))
        cond = term if cond is None else cond & term
    return rows.join(seen, cond, "left_anti")


def accept_new_rows(batch: DataFrame, epoch: int, state_dir: str) -> None:
    """Clean a batch and keep the rows whose duplicate key was never accepted before.

    Within the batch a key keeps its earliest-arriving row (received_at, then
    txn_id); across batches the key state of the batch's days decides. The
    accepted rows are written to ``state_dir/accepted``.
    """
    spark = batch.sparkSession
    prepared = cleaning.with_derived_columns(
        cleaning.drop_invalid_amounts(cleaning.normalize_type(batch)).select(*schema.ROW_COLUMNS, "received_at")
    )
    # Earliest arrival per key: an aggregation (combined map-side) and a semi-join on the id.
    first_ids = prepared.groupBy(*config.DUPLICATE_KEY).agg(
        F.min(F.struct("received_at", "txn_id")).getField("txn_id").alias("txn_id")
    )
    earliest = prepared.join(first_ids.select("txn_id"), "txn_id", "left_semi")
    days = [r["day"] for r in earliest.select("day").distinct().collect()]
    seen = _read_before(spark, f"{state_dir}/accepted", epoch, days)
    fresh = _key_anti_join(earliest, seen)
    fresh.write.mode("overwrite").partitionBy("day").parquet(f"{state_dir}/accepted/epoch={epoch}")


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint_dir: str, mode: str = "append") -> StreamingQuery:
    """Start a query over all files that have arrived; its state lies in RocksDB, so on disk rather than in memory."""
    conf, setting = stream.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(setting)
    conf.set(setting, ROCKSDB)
    try:
        return (
            stream.writeStream.foreachBatch(handler)
            .outputMode(mode)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        conf.set(setting, before)


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint_dir: str, mode: str = "append") -> None:
    _start(stream, handler, checkpoint_dir, mode).awaitTermination()


# Incremental load ---------------------------------------------------------------------


def load_incrementally(spark: SparkSession, source_dir: str, target_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Append arriving payments, cleaned like ``tx``, to ``target_dir``; return the target.

    Progress lives in ``target_dir/_checkpoint``; calling again resumes after
    the last completed batch and loads only new files.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        accept_new_rows(batch, epoch, target_dir)

    _run(payment_stream(spark, source_dir, files_per_batch), handle, f"{target_dir}/_checkpoint")
    return incremental_target(spark, target_dir)


def incremental_target(spark: SparkSession, target_dir: str) -> DataFrame:
    return spark.read.schema(ACCEPTED).parquet(f"{target_dir}/accepted").select(*schema.TX_COLUMNS)


# Lateness-bounded aggregates -------------------------------------------------------------

def first_arrivals(payments: DataFrame, delay: str = "72 hours") -> DataFrame:
    """Stream (update mode) of on-time payments with a new duplicate key; of copies the earliest arrival counts.

    A day's keys are forgotten, and its payments ignored, once payments arrive whose day closes ``delay`` later. With
    72 hours, that is the third day after it, whose first hour begins when the lateness limit has passed. A payment
    dated ahead of its arrival can't close a day early: it closes with the day on which it arrived.
    """
    rows = cleaning.drop_invalid_amounts(on_time(payments))
    arrival_hour = F.floor((F.unix_micros("received_at") - F.lit(_epoch_micros(config.STEP_ONE_START))) / 3_600_000_000)
    arrived = rows.withColumn("_arrival", (arrival_hour + 1).cast("int"))  # as a step; steps count from 1
    closes_at = F.timestamp_micros(F.least(lateness_deadline_micros(), lateness_deadline_micros("_arrival")))
    # All rows of a batch share one current time, so a key is new where its first time is also its last.
    return (
        arrived.select(*config.DUPLICATE_KEY, "received_at", "txn_id", "isFraud", closes_at.alias("closes_at"), F.current_timestamp().alias("batch"))
        .withWatermark("closes_at", delay)
        .groupBy(*config.DUPLICATE_KEY, "closes_at")
        .agg(F.min(F.struct("received_at", "txn_id", "isFraud")).alias("first"), F.min("batch").alias("since"), F.max("batch").alias("last"))
        .filter("since = last")
        .select("nameOrig", "amount", "first.isFraud", step_day("step").alias("day"))
    )


def daily_fraud_counts(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Per-day payment and fraud counts of on-time, deduplicated arriving payments.

    Each batch writes the count increments of the rows it accepted; the
    current table is their sum per day.
    """

    def handle(fresh: DataFrame, epoch: int) -> None:
        deltas = fresh.groupBy("day").agg(
            F.count(F.lit(1)).alias("txn_count"), count_where(F.col("isFraud") == 1).alias("fraud_count")
        )
        deltas.write.mode("overwrite").parquet(f"{state_dir}/counts/epoch={epoch}")

    _run(first_arrivals(payment_stream(spark, source_dir, files_per_batch)), handle, f"{state_dir}/_checkpoint", "update")
    return current_daily_counts(spark, state_dir)


def _log(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The rows that all batches wrote below ``path``, with their ``epoch``; none before the first batch."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"{columns}, epoch bigint")
    return spark.read.schema(f"{columns}, epoch bigint").parquet(path)


def current_daily_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    return (
        _log(spark, f"{state_dir}/counts", "day int, txn_count bigint, fraud_count bigint")
        .groupBy("day")
        .agg(F.sum("txn_count").alias("txn_count"), F.sum("fraud_count").alias("fraud_count"))
    )


SENDER_DAYS = "nameOrig string, txn_count bigint, total_amount decimal(25,2), day int"


def structuring_alerts(
    spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int = 1, rules: config.MonitoringRules = config.RULES
) -> DataFrame:
    """Structuring sender-days over on-time, deduplicated arriving payments.

    Each batch adds its payments to the totals of their sender-days, reading earlier totals of those days only, and
    emits the sender-days that meet the rule; a later emission of a sender-day replaces the earlier one.
    """

    def handle(fresh: DataFrame, epoch: int) -> None:
        added = fresh.groupBy("nameOrig", "day").agg(
            F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast(schema.MONEY_SUM).alias("total_amount")
        )
        added.write.mode("overwrite").partitionBy("day").parquet(f"{state_dir}/totals/epoch={epoch}")
        totals = _log(spark, f"{state_dir}/totals", SENDER_DAYS).filter(F.col("epoch") <= epoch)
        days = [r["day"] for r in totals.filter(F.col("epoch") == epoch).select("day").distinct().collect()]
        sums = (
            totals.filter(F.col("day").isin(days))
            .groupBy("nameOrig", "day")
            .agg(F.sum("txn_count").alias("txn_count"), F.sum("total_amount").cast(schema.MONEY_SUM).alias("total_amount"), F.max("epoch").alias("last"))
        )
        alerts = sums.filter(
            (F.col("last") == epoch)
            & (F.col("txn_count") > rules.structuring_count_over)
            & (F.col("total_amount") > rules.structuring_total_over)
        )
        alerts.drop("last").write.mode("overwrite").parquet(f"{state_dir}/alerts/epoch={epoch}")

    _run(first_arrivals(payment_stream(spark, source_dir, files_per_batch)), handle, f"{state_dir}/_checkpoint", "update")
    return current_structuring_alerts(spark, state_dir)


def current_structuring_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    latest = F.max_by(F.struct("txn_count", "total_amount"), "epoch").alias("latest")
    return _log(spark, f"{state_dir}/alerts", SENDER_DAYS).groupBy("nameOrig", "day").agg(latest).select("nameOrig", "day", "latest.*")


# Fraud alerts from payments and scores ------------------------------------------------------

SCORE_ORDER = ("scored_at", "model_version", "fraud_probability", "anomaly_score")
ALERT_COLUMNS = ("txn_id", "nameOrig", "nameDest", "type", "amount", "fraud_probability", "model_version", "scored_at")


def _ddl(fields: list[T.StructField]) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)


PAYLOAD = _ddl(schema.PAYLOAD_FIELDS)
SCORED_PAYMENT = f"txn_id bigint, {PAYLOAD}, scored_at timestamp, model_version string, fraud_probability double, active boolean"


def scored_payments(payments: DataFrame, scores: DataFrame) -> DataFrame:
    """Stream of payments with their current score, again whenever either arrives; the state is one row per payment.

    ``highest`` is the highest probability that the payment ever had.
    """
    payload = F.struct(*config.PAYLOAD_COLUMNS)
    score = F.struct(*SCORE_ORDER)
    arrived = payments.select("txn_id", payload.alias("payment"))
    scored = scores.withColumn("fraud_probability", nan_to_null("fraud_probability")).select("txn_id", score.alias("score"))
    return (
        arrived.withColumn("score", F.lit(None).cast(_struct(SCORE_ORDER, schema.MODEL_SCORES.fields)))
        .unionByName(scored.withColumn("payment", F.lit(None).cast(T.StructType(schema.PAYLOAD_FIELDS))))
        .groupBy("txn_id")
        .agg(F.max("payment").alias("payment"), F.max("score").alias("score"), F.max("score.fraud_probability").alias("highest"))
    )


def _struct(names: tuple, fields: list[T.StructField]) -> T.StructType:
    by_name = {f.name: f for f in fields}
    return T.StructType([by_name[name] for name in names])


def fraud_alerts(
    spark: SparkSession, payment_dir: str, score_dir: str, state_dir: str, threshold: float = 0.5, files_per_batch: int = 1
) -> DataFrame:
    """Open fraud alerts: payments, without repeated copies, whose current score reaches ``threshold``.

    Two queries run side by side. One keeps each payment's current score and emits a row whenever an alert opens,
    changes or is withdrawn. The other keeps the lowest id of equal payments and emits it where copies arrive; alerts
    of the other copies then no longer count. Neither reads earlier input again.
    """

    def write_alerts(changed: DataFrame, epoch: int) -> None:
        active = F.coalesce(F.col("score.fraud_probability") >= threshold, F.lit(False))
        (
            changed.filter(F.col("payment").isNotNull() & (F.col("highest") >= threshold))
            .select("txn_id", "payment.*", "score.scored_at", "score.model_version", "score.fraud_probability", active.alias("active"))
            .write.mode("overwrite").parquet(f"{state_dir}/alerts/epoch={epoch}")
        )

    def write_copies(changed: DataFrame, epoch: int) -> None:
        changed.filter("first_id < last_id").drop("last_id").write.mode("overwrite").parquet(f"{state_dir}/copies/epoch={epoch}")

    payments = payment_stream(spark, payment_dir, files_per_batch)
    copies = payments.groupBy(*config.PAYLOAD_COLUMNS).agg(F.min("txn_id").alias("first_id"), F.max("txn_id").alias("last_id"))
    scored = scored_payments(payments, score_stream(spark, score_dir, files_per_batch))
    queries = [
        _start(copies, write_copies, f"{state_dir}/_copies_checkpoint", "update"),
        _start(scored, write_alerts, f"{state_dir}/_checkpoint", "update"),
    ]
    for query in queries:
        query.awaitTermination()
    return current_fraud_alerts(spark, state_dir)


def current_fraud_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The last state of each alert, without withdrawn ones and without those of repeated copies."""
    alerts = _log(spark, f"{state_dir}/alerts", SCORED_PAYMENT)
    row = F.struct(*[c for c in alerts.columns if c not in ("txn_id", "epoch")])
    current = alerts.groupBy("txn_id").agg(F.max_by(row, "epoch").alias("latest")).select("txn_id", "latest.*").filter("active")
    copies = _log(spark, f"{state_dir}/copies", f"{PAYLOAD}, first_id bigint")
    firsts = copies.groupBy(*[F.col(c).alias(f"_k_{c}") for c in config.PAYLOAD_COLUMNS]).agg(F.min("first_id").alias("first_id"))
    repeated = F.col("txn_id") > F.col("first_id")
    for c in config.PAYLOAD_COLUMNS:
        repeated = repeated & F.col(c).eqNullSafe(F.col(f"_k_{c}"))
    return current.join(firsts, repeated, "left_anti").select(*ALERT_COLUMNS)
