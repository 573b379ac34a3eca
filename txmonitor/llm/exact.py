"""Exact deduplication of documents by a tree of merges over sorted digest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmonitor.llm.common import WHITE_SPACE, keep_chosen, row_key, saved, whole_text

#: DuckDB over ``documents``: what :func:`exact_duplicates` returns.
EXACT_DUPLICATES_SQL = r"""
WITH normal AS (
  SELECT doc_id, length(coalesce(text, '')) AS length,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents
), chosen AS (
  SELECT text_sha256, first(doc_id ORDER BY length DESC, doc_id) AS keep_id, count(*) AS group_size
  FROM normal GROUP BY text_sha256
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256
FROM normal JOIN chosen USING (text_sha256)
"""


def exact_duplicates(docs: DataFrame, runs: int = 64, fan_in: int = 4) -> DataFrame:
    """Which document stays of each set of documents with equal text, white space aside.

    The digests start in ``runs`` runs. In each round ``fan_in`` runs exchange their digests and
    merge: Spark sorts each merged run by digest and keeps of equal digests one row, with the
    candidate to keep and the count so far. A text that a third of all documents share thus
    shrinks to one row for each run before runs meet. Two texts count as equal when SHA-256,
    length and a second, unrelated hash of their normal form all agree.

    Of equal texts the one with the most code points before normalisation stays, then the smallest
    ``doc_id``; rows without an id come last. A missing text counts as empty, and all empty texts are
    equal. Rows that repeat both id and text share one decision. Returns one row for each input row:
    ``doc_id, keep_id, group_size, kept, text_sha256``; no rows for an empty table.
    """
    text = F.translate(whole_text(), WHITE_SPACE, "")
    same = ["text_sha256", "letters", "check"]
    digests = saved(
        docs.select("doc_id", F.char_length(whole_text()).alias("length"), text.alias("normal")).select(
            "doc_id",
            "length",
            F.sha2("normal", 256).alias("text_sha256"),
            F.char_length("normal").alias("letters"),
            F.xxhash64("normal").alias("check"),
        )
    )
    merged = digests.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(runs)).alias("run"),
        *same,
        F.struct((-F.col("length")).alias("shortness"), F.col("doc_id").isNull().alias("nameless"), "doc_id").alias("best"),
        F.lit(1).cast("long").alias("group_size"),
    )
    while True:
        merged = merged.groupBy("run", *same).agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size"))
        if runs == 1:
            break
        runs = -(-runs // fan_in)
        merged = merged.withColumn("run", F.col("run") % runs)
    chosen = merged.select(*same, F.col("best.doc_id").alias("keep_id"), "group_size")
    return digests.join(chosen, same).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each text, chosen as in :func:`exact_duplicates`, also where ids are missing or repeated."""
    decided = exact_duplicates(docs.select(row_key().alias("doc_id"), "text"))
    return keep_chosen(docs, decided.select(F.col("doc_id").alias("key"), "kept"))
