"""Cleaning, audits and deduplication of the payment log.

Two cleaned views of the log exist because the monitoring SQL and the
modelling code define cleanliness differently:

- ``tx`` (``clean_transactions``): type normalised, non-positive amounts
  dropped, balance errors, flags and day derived, and key duplicates
  (same step, sender, receiver and amount) collapsed to the lowest ``txn_id``.
- ``px`` (``dedup_exact``): only exact re-deliveries (all eleven payload
  columns equal) collapsed to the lowest ``txn_id``; nothing else changes.

Most keys occur once. Deduplication first counts hashes of the keys and then
compares only rows whose hash occurs again, so nearly all others are neither
shuffled nor sorted, however many keys repeat. Of the compared rows it keeps the lowest ``txn_id`` per key, by an
aggregation that combines map-side: neither a hot sender nor a large group of
re-delivered copies lands in a single task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmonitor import config, schema
from txmonitor.functions.columns import flag, normalized_type, step_day

MONEY = "decimal(15,2)"
MARK_WORDS = 1 << 19  # of 64 bits each

# Writes a table under a name and returns it as stored, which ends its lineage.
Keep = Callable[[str, Callable[[], DataFrame]], DataFrame]


def normalize_type(raw: DataFrame) -> DataFrame:
    """Upper-case ``type`` and strip plain spaces around it."""
    return raw.withColumn("type", normalized_type("type"))


def drop_invalid_amounts(df: DataFrame) -> DataFrame:
    """Remove rows with ``amount <= 0``; rows with a NULL amount stay."""
    return df.filter((F.col("amount") > 0) | F.col("amount").isNull())


def prepared_rows(raw: DataFrame) -> DataFrame:
    """Steps 1-2 of cleaning: normalised type, invalid amounts removed."""
    return drop_invalid_amounts(normalize_type(raw)).select(*schema.ROW_COLUMNS)


def null_audit(prepared: DataFrame) -> DataFrame:
    """Rows with a missing step, type or amount; nothing is removed."""
    return prepared.filter(F.col("step").isNull() | F.col("type").isNull() | F.col("amount").isNull())


def sender_balance_audit(prepared: DataFrame, types=config.SUSPICIOUS_TYPES) -> DataFrame:
    """TRANSFER and CASH_OUT rows whose sender balance moved by other than the amount.

    The comparison is exact on decimals, so a one-cent drift is reported.
    """
    moved = F.col("oldbalanceOrg") - F.col("amount")
    return prepared.filter(F.col("type").isin(*types) & (moved != F.col("newbalanceOrig")))


def receiver_balance_audit(prepared: DataFrame, types=config.SUSPICIOUS_TYPES) -> DataFrame:
    """TRANSFER and CASH_OUT rows whose receiver balance moved by other than the amount."""
    moved = F.col("newbalanceDest") - F.col("oldbalanceDest")
    return prepared.filter(F.col("type").isin(*types) & (moved != F.col("amount")))


def type_domain_audit(raw: DataFrame, allowed=config.KNOWN_TYPES) -> DataFrame:
    """Payments whose normalised type is missing or not one of the known codes."""
    norm = normalized_type("type")
    return (
        raw.select("txn_id", "type", norm.alias("normalized_type"))
        .filter(F.col("normalized_type").isNull() | ~F.col("normalized_type").isin(*allowed))
    )


def with_derived_columns(df: DataFrame, rules: config.MonitoringRules = config.RULES) -> DataFrame:
    """Balance errors, high-amount and suspicious-type flags and the step day."""
    return df.withColumns(
        {
            "balance_error": F.expr(
                f"try_cast(oldbalanceOrg - amount - newbalanceOrig AS {MONEY})"
            ),
            "dest_balance_error": F.expr(
                f"try_cast(newbalanceDest - oldbalanceDest - amount AS {MONEY})"
            ),
            "high_amount_flag": flag(F.col("amount") > rules.large_amount),
            "suspicious_type_flag": flag(F.col("type").isin(*config.SUSPICIOUS_TYPES)),
            "day": step_day("step"),
        }
    )


def enriched_rows(raw: DataFrame) -> DataFrame:
    """Steps 1-3 of cleaning: prepared rows with the derived columns."""
    return with_derived_columns(prepared_rows(raw))


def _key_statistics(df: DataFrame, keys) -> DataFrame:
    """Per duplicate key: row count and lowest ``txn_id``.

    A hash aggregation with map-side combining, so even a key holding a large
    share of all rows (a file re-delivered many times) shrinks to one row per
    task before the shuffle.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("dup_count"), F.min("txn_id").alias("_first_id"))


def ranked_duplicates(enriched: DataFrame, keys=config.DUPLICATE_KEY) -> DataFrame:
    """Every row with ``dup_count`` and ``key_rank`` (1 for the lowest ``txn_id`` of its key, else 2).

    Key statistics are joined back on the key, NULL matching NULL; adaptive
    execution splits the join partition of an oversized key across tasks.
    """
    stats = _key_statistics(enriched, keys).select(*[F.col(k).alias(f"_k_{k}") for k in keys], "dup_count", "_first_id")
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = term if cond is None else cond & term
    joined = enriched.join(stats, cond)
    return joined.select(
        *enriched.columns,
        "dup_count",
        F.when(F.col("txn_id") == F.col("_first_id"), 1).otherwise(2).alias("key_rank"),
    )


def duplicate_counts(enriched: DataFrame, keys=config.DUPLICATE_KEY) -> DataFrame:
    """Every row with the number of rows sharing its duplicate key (NULLs match)."""
    return ranked_duplicates(enriched, keys).drop("key_rank")


def first_by_key(df: DataFrame, keys=config.DUPLICATE_KEY) -> DataFrame:
    """Keep the row with the lowest ``txn_id`` per key: an aggregation, then a semi-join on the id."""
    firsts = df.groupBy(*keys).agg(F.min("txn_id").alias("txn_id")).select("txn_id")
    return df.join(firsts, "txn_id", "left_semi")


def built(name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """A ``Keep`` that writes nothing."""
    return build()


def by_repetition(df: DataFrame, keys, keep: Keep, name: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``keys`` no other row has, and the remaining ones.

    Rows are told apart by a hash of their keys. Different keys with the same hash are among the remaining rows, which
    the caller compares exactly. Repeated hashes set bits in a table of at most ``MARK_WORDS`` rows, which Spark sends
    to the rows at every input size. A row whose bit is not set stays where it is; only the few others are shuffled, to
    look their hash up. Repeated hashes, their bits and these rows are kept as tables that begin with ``name``.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    counts = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))
    repeated = keep(name, lambda: counts.filter("_n > 1").select("_hash"))
    word, bit = F.expr(f"shiftrightunsigned(_hash, 6) & {MARK_WORDS - 1}L"), F.expr("shiftleft(1L, CAST(_hash & 63 AS INT))")
    marks = keep(f"{name}_marks", lambda: repeated.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_marks")))
    looked_up = hashed.withColumn("_word", word).join(F.broadcast(marks), "_word", "left")
    marked = F.coalesce(F.col("_marks").bitwiseAND(bit) != 0, F.lit(False))
    near = keep(f"{name}_rows", lambda: looked_up.filter(marked).select(hashed.columns))
    single = looked_up.filter(~marked).select(hashed.columns).unionByName(near.join(repeated, "_hash", "left_anti"))
    return single.drop("_hash"), near.join(repeated, "_hash", "left_semi").drop("_hash")


def clean_transactions(raw: DataFrame, keep: Keep = built) -> DataFrame:
    """The cleaned table ``tx``: normalise, drop invalid amounts, enrich, dedup by key."""
    single, repeated = by_repetition(enriched_rows(raw), config.DUPLICATE_KEY, keep, "tx_repeated")
    return single.unionByName(first_by_key(repeated)).select(*schema.TX_COLUMNS)


def dedup_exact(raw: DataFrame, keep: Keep = built) -> DataFrame:
    """The modelling table ``px``: exact re-deliveries collapse to the lowest ``txn_id``.

    All eleven payload columns are compared exactly, NULL matching NULL; types
    stay raw and non-positive amounts stay. Every kept column is part of the
    key, so repeated rows take a hash aggregation with map-side combining, not a sort.
    """
    single, repeated = by_repetition(raw.select(*schema.ROW_COLUMNS), config.PAYLOAD_COLUMNS, keep, "px_repeated")
    firsts = repeated.groupBy(*config.PAYLOAD_COLUMNS).agg(F.min("txn_id").alias("txn_id"))
    return single.unionByName(firsts).select(*schema.ROW_COLUMNS)


def load_profile(raw: DataFrame) -> DataFrame:
    """Row accounting of the load: raw rows, exact duplicates removed, fraud share.

    Exact-duplicate groups are counted with one hash aggregation; the label is
    part of the group key, so each group contributes its label once.
    """
    groups = raw.groupBy(*config.PAYLOAD_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return groups.agg(
        F.sum("_copies").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("clean_rows"),
        F.sum("isFraud").cast("bigint").alias("fraud_count"),
        F.round(F.avg("isFraud") * 100.0, 4).alias("fraud_rate"),
    ).select(
        "raw_rows",
        "clean_rows",
        (F.col("raw_rows") - F.col("clean_rows")).alias("dup_removed"),
        "fraud_count",
        "fraud_rate",
    )


def amount_as_double(df: DataFrame) -> DataFrame:
    """Money as doubles, for modelling code that needs floating point."""
    return df.withColumns({c: F.col(c).cast("double") for c in config.MONEY_COLUMNS})


# Reference SQL (DuckDB dialect) over the raw ``payments`` view. The chain of
# common table expressions mirrors the cleaning steps and is shared by the
# monitoring queries' reference SQL.
PREPARED_CTE = """
prepared AS (
    SELECT txn_id, step, trim(upper(type), ' ') AS type, amount, nameOrig, oldbalanceOrg,
           newbalanceOrig, nameDest, oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud
    FROM payments
    WHERE amount > 0 OR amount IS NULL
)"""

ENRICHED_CTE = (
    PREPARED_CTE
    + """,
enriched AS (
    SELECT *,
           CAST(oldbalanceOrg - amount - newbalanceOrig AS DECIMAL(15,2)) AS balance_error,
           CAST(newbalanceDest - oldbalanceDest - amount AS DECIMAL(15,2)) AS dest_balance_error,
           CAST(CASE WHEN amount > 200000 THEN 1 ELSE 0 END AS INTEGER) AS high_amount_flag,
           CAST(CASE WHEN type IN ('TRANSFER', 'CASH_OUT') THEN 1 ELSE 0 END AS INTEGER) AS suspicious_type_flag,
           CAST(step // 24 AS INTEGER) AS day
    FROM prepared
)"""
)

TX_CTE = (
    "WITH "
    + ENRICHED_CTE
    + """,
tx AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY step, nameOrig, nameDest, amount ORDER BY txn_id) AS rn
        FROM enriched
    ) WHERE rn = 1
)
"""
)

PX_CTE = """WITH px AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT txn_id, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
               oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud,
               row_number() OVER (
                   PARTITION BY step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
                                oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud
                   ORDER BY txn_id) AS rn
        FROM payments
    ) WHERE rn = 1
)
"""

CLEAN_TRANSACTIONS_SQL = TX_CTE + "SELECT * FROM tx"

NULL_AUDIT_SQL = (
    "WITH "
    + PREPARED_CTE
    + "\nSELECT * FROM prepared WHERE step IS NULL OR type IS NULL OR amount IS NULL"
)

SENDER_BALANCE_AUDIT_SQL = (
    "WITH "
    + PREPARED_CTE
    + "\nSELECT * FROM prepared WHERE type IN ('TRANSFER', 'CASH_OUT') AND oldbalanceOrg - amount <> newbalanceOrig"
)

RECEIVER_BALANCE_AUDIT_SQL = (
    "WITH "
    + PREPARED_CTE
    + "\nSELECT * FROM prepared WHERE type IN ('TRANSFER', 'CASH_OUT') AND newbalanceDest - oldbalanceDest <> amount"
)

DUPLICATE_COUNTS_SQL = (
    "WITH "
    + ENRICHED_CTE
    + "\nSELECT *, count(*) OVER (PARTITION BY step, nameOrig, nameDest, amount) AS dup_count FROM enriched"
)

TYPE_DOMAIN_AUDIT_SQL = """
SELECT txn_id, type, normalized_type FROM (
    SELECT txn_id, type, trim(upper(type), ' ') AS normalized_type FROM payments
) WHERE normalized_type IS NULL
   OR normalized_type NOT IN ('CASH_OUT', 'PAYMENT', 'CASH_IN', 'TRANSFER', 'DEBIT')
"""

LOAD_PROFILE_SQL = (
    PX_CTE
    + """SELECT (SELECT count(*) FROM payments) AS raw_rows,
       count(*) AS clean_rows,
       (SELECT count(*) FROM payments) - count(*) AS dup_removed,
       CAST(sum(isFraud) AS BIGINT) AS fraud_count,
       round(avg(isFraud) * 100.0, 4) AS fraud_rate
FROM px"""
)
