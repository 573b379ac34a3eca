"""Writers for result tables, exports and small JSON records."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as Parquet, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Header CSV export for spreadsheet and BI consumers.

    Text is written exactly: Spark trims leading and trailing spaces by default,
    which would silently change padded codes, so trimming is turned off.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def export_json(df: DataFrame, path: str) -> None:
    """JSON-lines export, one object per row; nested structs stay nested."""
    df.write.mode("overwrite").json(path)


def read_json(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_record(spark: SparkSession, record: dict, path: str) -> None:
    """Write one small record (run metrics, alert rules) as a JSON document."""
    df = spark.createDataFrame([(json.dumps(record, sort_keys=True),)], "value string")
    df.coalesce(1).write.mode("overwrite").text(path)


def read_record(spark: SparkSession, path: str) -> dict:
    row = spark.read.text(path).first()
    return json.loads(row["value"]) if row else {}
