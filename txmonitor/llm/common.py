"""Steps that the document operators share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# What the operators call white space: the space and the control characters from tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def whole_text(column: str = "text") -> Column:
    """The text of a row, where a missing text counts as an empty one."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def fold(column: str, folds: int) -> Column:
    """Number of the fold of a row, from the CRC-32 of its id as text; a missing id counts as an empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % folds


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder that all executors share.

    It is the one that ``spark.checkpoint.dir`` names; only where nothing names one, as in tests, a
    temporary folder is made.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read from there, so later steps don't compute it again."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder as a Parquet table, which takes less room than :func:`saved`, and read from there."""
    path = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the same with underscores behind it where ``df`` already has such a column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_key() -> Column:
    """What tells documents apart also where ids are missing or repeated: the id, missing ones last, and a digest of the text."""
    return F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.unhex(F.sha2(whole_text(), 256)).alias("digest"))


def keep_chosen(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """The rows of ``docs`` that were chosen, and only one of those that repeat both id and text.

    ``decided`` has the :func:`row_key` of every row as ``key``, and whether it is ``kept``.
    """
    name = free_name(docs, "_key")
    keyed = docs.withColumn(name, row_key())
    counts = decided.groupBy("key", "kept").agg(F.count("*").alias("times"))
    leave = saved(counts.where(~F.col("kept") | (F.col("times") > 1)))
    found = keyed.join(leave, keyed[name] == leave["key"], "left_anti")
    repeated = leave.where("kept")
    if not repeated.isEmpty():
        found = found.unionByName(keyed.join(repeated, keyed[name] == repeated["key"], "left_semi").dropDuplicates([name]))
    return found.drop(name)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that work arrays stay small beside long texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def whole_groups(
    batches: Iterator[pa.RecordBatch], same_group: Callable[[pa.Table], np.ndarray], rows: int
) -> Iterator[pa.Table]:
    """Cut a partition that is sorted by group into tables of about ``rows`` rows that hold whole groups.

    ``same_group`` returns for each row but the first whether it belongs to the group of the row before it.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        starts = np.flatnonzero(~same_group(table)) + 1
        if len(starts):
            yield table.slice(0, starts[-1])
            table = table.slice(starts[-1])
        held, count = table.to_batches(), table.num_rows
    if count:
        yield pa.Table.from_batches(held).combine_chunks()
