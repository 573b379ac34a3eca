"""Readers for the payment log, the model score log and landed CSV lines.

Each table is one Parquet dataset named ``<table>.parquet`` inside a data
folder. Readers apply the explicit schema so a drifting file fails loudly
instead of silently changing types, and return lazy DataFrames: filters and
projections written later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from txmonitor import schema


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (local path or URI)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded payment log, one row per delivered payment record."""
    return spark.read.schema(schema.PAYMENTS).parquet(table_path(data_dir, "payments"))


def read_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The production model's score log, one row per scoring of a payment."""
    return spark.read.schema(schema.MODEL_SCORES).parquet(table_path(data_dir, "model_scores"))


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text lines of landed CSV payment files, not yet parsed."""
    return spark.read.schema(schema.CSV_LINES).parquet(table_path(data_dir, "payment_csv_lines"))


def read_payments_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load header CSV payment files into the typed eleven-column table.

    Files must carry a header naming the payload columns; the header is
    checked against the schema rather than trusted.
    """
    return (
        spark.read.schema(T.StructType(schema.PAYLOAD_FIELDS))
        .option("header", True)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def preview(raw: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` payments by ``txn_id``, a stable sample for eyeballing a load."""
    return raw.orderBy("txn_id").limit(n)


def snapshot_table(df: DataFrame, path: str) -> DataFrame:
    """Materialise a working copy of ``df`` at ``path`` and read it back; the source is untouched."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_scored(spark: SparkSession, path: str) -> DataFrame:
    """Reload a scored table written by the scoring job (Parquet), for tuning and reporting."""
    return spark.read.schema(SCORED).parquet(path)


SCORED = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", schema.MONEY),
        T.StructField("nameOrig", T.StringType()),
        T.StructField("nameDest", T.StringType()),
        T.StructField("oldbalanceOrg", schema.MONEY),
        T.StructField("newbalanceOrig", schema.MONEY),
        T.StructField("oldbalanceDest", schema.MONEY),
        T.StructField("newbalanceDest", schema.MONEY),
        T.StructField("fraud_probability", T.DoubleType()),
        T.StructField("anomaly_score_norm", T.DoubleType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("risk_level", T.StringType()),
        T.StructField("predicted_fraud", T.IntegerType()),
        T.StructField("isFraud", T.IntegerType()),
    ]
)
