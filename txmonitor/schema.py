"""Explicit schemas of the input and output tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
MONEY_SUM = T.DecimalType(25, 2)

PAYLOAD_FIELDS = [
    T.StructField("step", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("nameOrig", T.StringType()),
    T.StructField("oldbalanceOrg", MONEY),
    T.StructField("newbalanceOrig", MONEY),
    T.StructField("nameDest", T.StringType()),
    T.StructField("oldbalanceDest", MONEY),
    T.StructField("newbalanceDest", MONEY),
    T.StructField("isFraud", T.IntegerType()),
    T.StructField("isFlaggedFraud", T.IntegerType()),
]

PAYMENTS = T.StructType(
    [T.StructField("txn_id", T.LongType())]
    + PAYLOAD_FIELDS
    + [
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

MODEL_SCORES = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("fraud_probability", T.DoubleType()),
        T.StructField("anomaly_score", T.DoubleType()),
    ]
)

CSV_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# Columns of the cleaned table tx, in order.
TX_COLUMNS = (
    "txn_id",
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
    "isFlaggedFraud",
    "balance_error",
    "dest_balance_error",
    "high_amount_flag",
    "suspicious_type_flag",
    "day",
)

# Columns of a payment row with its id, before derived columns.
ROW_COLUMNS = TX_COLUMNS[:12]

# Columns of the scored table sc, in order.
SCORED_COLUMNS = (
    "txn_id",
    "step",
    "type",
    "amount",
    "nameOrig",
    "nameDest",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
    "fraud_probability",
    "anomaly_score_norm",
    "risk_score",
    "risk_level",
    "predicted_fraud",
    "isFraud",
)
