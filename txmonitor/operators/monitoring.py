"""Anti-money-laundering monitoring queries over the cleaned table ``tx``.

Each query is a plain ``DataFrame -> DataFrame`` function. Aggregations rely on
Spark's partial (map-side) aggregation, so a sender that sends a large share
of all payments costs one pre-aggregated row per task rather than one hot
shuffle partition. The per-sender window queries (running total, amount rank,
previous amount) never put all of one sender's rows into a single window
partition: they pre-aggregate per (sender, step) or per (sender, amount range)
and join the small per-group results back.

NULL group keys form their own group throughout, as in SQL ``GROUP BY``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txmonitor import config
from txmonitor.config import RULES, MonitoringRules
from txmonitor.functions.columns import count_where
from txmonitor.operators.cleaning import TX_CTE

MONEY_SUM = "decimal(25,2)"


def large_transactions(tx: DataFrame, limit: int = RULES.large_amount) -> DataFrame:
    """Payments above the fixed large-amount limit."""
    return tx.filter(F.col("amount") > limit)


def top_transactions(tx: DataFrame, k: int = RULES.top_k) -> DataFrame:
    """The ``k`` largest payments; NULL amounts last, ties by lower ``txn_id``."""
    return tx.orderBy(F.desc_nulls_last("amount"), F.asc("txn_id")).limit(k)


def risky_type_counts(tx: DataFrame, types=config.SUSPICIOUS_TYPES) -> DataFrame:
    """Payment counts of the high-risk types that occur."""
    return tx.filter(F.col("type").isin(*types)).groupBy("type").agg(F.count(F.lit(1)).alias("txn_count"))


def structuring(tx: DataFrame, rules: MonitoringRules = RULES) -> DataFrame:
    """Sender-days with many payments adding up to a large total (smurfing)."""
    return (
        tx.groupBy("nameOrig", "day")
        .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast(MONEY_SUM).alias("total_amount"))
        .filter((F.col("txn_count") > rules.structuring_count_over) & (F.col("total_amount") > rules.structuring_total_over))
    )


def repeated_pairs(tx: DataFrame, count_over: int = RULES.repeated_pair_count_over) -> DataFrame:
    """Directed sender-receiver pairs with more than ``count_over`` payments."""
    return (
        tx.groupBy("nameOrig", "nameDest")
        .agg(F.count(F.lit(1)).alias("transfer_count"))
        .filter(F.col("transfer_count") > count_over)
    )


def _top_counts(df: DataFrame, key: str, name: str, k: int, value=None) -> DataFrame:
    agg = F.count(F.lit(1)) if value is None else value
    return (
        df.groupBy(key)
        .agg(agg.alias(name))
        .orderBy(F.desc(name), F.asc_nulls_last(key))
        .limit(k)
    )


def high_frequency_accounts(tx: DataFrame, k: int = RULES.top_k) -> DataFrame:
    """The ``k`` senders with the most payments."""
    return _top_counts(tx, "nameOrig", "txn_count", k)


def hourly_volume(tx: DataFrame) -> DataFrame:
    """Payments per absolute hourly step, busiest first."""
    return (
        tx.groupBy("step")
        .agg(F.count(F.lit(1)).alias("txn_count"))
        .orderBy(F.desc("txn_count"), F.asc_nulls_last("step"))
    )


def sender_mismatch(tx: DataFrame, tolerance: int = RULES.balance_tolerance) -> DataFrame:
    """Payments whose sender balance error exceeds ``tolerance``, any type."""
    return tx.filter(F.abs("balance_error") > tolerance)


def receiver_mismatch(tx: DataFrame, tolerance: int = RULES.balance_tolerance) -> DataFrame:
    """Payments whose receiver balance error exceeds ``tolerance``, any type."""
    return tx.filter(F.abs("dest_balance_error") > tolerance)


def frequent_error_accounts(tx: DataFrame, tolerance: int = RULES.balance_tolerance) -> DataFrame:
    """Sender balance errors per sender, most first."""
    return (
        sender_mismatch(tx, tolerance)
        .groupBy("nameOrig")
        .agg(F.count(F.lit(1)).alias("error_count"))
        .orderBy(F.desc("error_count"), F.asc_nulls_last("nameOrig"))
    )


def _is_fraud() -> F.Column:
    return F.col("isFraud") == 1


def fraud_by_type(tx: DataFrame) -> DataFrame:
    """Fraud-labelled payments per type; types without fraud show 0."""
    return tx.groupBy("type").agg(count_where(_is_fraud()).alias("fraud_count"))


def fraud_rate_by_type(tx: DataFrame) -> DataFrame:
    """Percentage of fraud-labelled payments per type, unrounded."""
    return tx.groupBy("type").agg(
        (F.lit(100.0) * count_where(_is_fraud()) / F.count(F.lit(1))).alias("fraud_rate")
    )


def amount_band(rules: MonitoringRules = RULES) -> F.Column:
    """Low, Medium or High amount band; a NULL amount falls in High."""
    a = F.col("amount")
    return F.when(a < rules.band_low_under, "Low").when(a < rules.band_medium_under, "Medium").otherwise("High")


def fraud_by_amount_band(tx: DataFrame, rules: MonitoringRules = RULES) -> DataFrame:
    """Fraud-labelled payments per amount band."""
    return tx.groupBy(amount_band(rules).alias("range")).agg(count_where(_is_fraud()).alias("fraud_count"))


def top_flows(tx: DataFrame, k: int = RULES.top_k) -> DataFrame:
    """The ``k`` directed pairs moving the most money."""
    return (
        tx.groupBy("nameOrig", "nameDest")
        .agg(F.sum("amount").cast(MONEY_SUM).alias("total_amount"))
        .orderBy(F.desc_nulls_last("total_amount"), F.asc_nulls_last("nameOrig"), F.asc_nulls_last("nameDest"))
        .limit(k)
    )


def round_trip_pairs(tx: DataFrame) -> DataFrame:
    """Directed pairs (A, B) paid in both directions, with ``pairings = m * n``.

    ``m`` counts payments A to B and ``n`` payments B to A; a self-payment pair
    matches itself. Pairs are counted first, so the join sees one row per
    distinct pair, never one row per payment.
    """
    pairs = (
        tx.filter(F.col("nameOrig").isNotNull() & F.col("nameDest").isNotNull())
        .groupBy("nameOrig", "nameDest")
        .agg(F.count(F.lit(1)).alias("m"))
    )
    reverse = pairs.select(
        F.col("nameOrig").alias("_back_dest"), F.col("nameDest").alias("_back_orig"), F.col("m").alias("n")
    )
    return pairs.join(
        reverse,
        (F.col("nameOrig") == F.col("_back_orig")) & (F.col("nameDest") == F.col("_back_dest")),
    ).select("nameOrig", "nameDest", (F.col("m") * F.col("n")).alias("pairings"))


def circular_transactions(tx: DataFrame, chunk_rows: int = 1 << 20, partitions: int | None = None) -> DataFrame:
    """One row (A, B) for every pairing of a payment A to B with a payment B to A.

    The output repeats each pair ``m * n`` times. Pair counts are joined first
    and only then expanded; a pair with a huge product is cut into chunks of
    ``chunk_rows`` that are spread over tasks before expansion.
    """
    counted = round_trip_pairs(tx)
    chunks = counted.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("pairings") - 1) / chunk_rows).cast("long")))
    ).withColumn("_size", F.least(F.lit(chunk_rows).cast("long"), F.col("pairings") - F.col("_chunk") * chunk_rows))
    parts = partitions or tx.sparkSession.sparkContext.defaultParallelism
    spread = chunks.repartition(parts, "nameOrig", "nameDest", "_chunk")
    return spread.select(
        "nameOrig", "nameDest", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size"))).alias("_i")
    ).drop("_i")


def basic_risk_score(tx: DataFrame, rules: MonitoringRules = RULES) -> DataFrame:
    """Per sender: 2 points per payment above the large limit, 1 above the medium limit."""
    a = F.col("amount")
    points = F.when(a > rules.large_amount, 2).when(a > rules.medium_amount, 1).otherwise(0)
    return (
        tx.groupBy("nameOrig")
        .agg(F.sum(points).cast("bigint").alias("risk_score"))
        .orderBy(F.desc("risk_score"), F.asc_nulls_last("nameOrig"))
    )


def flag_risk_score(tx: DataFrame) -> DataFrame:
    """Per sender: sum of high-amount and suspicious-type flags."""
    return (
        tx.groupBy("nameOrig")
        .agg(F.sum(F.col("high_amount_flag") + F.col("suspicious_type_flag")).cast("bigint").alias("risk_score"))
        .orderBy(F.desc("risk_score"), F.asc_nulls_last("nameOrig"))
    )


def daily_volume(tx: DataFrame) -> DataFrame:
    """Payments per day; days without payments are not filled in."""
    return tx.groupBy("day").agg(F.count(F.lit(1)).alias("txn_count"))


def daily_fraud(tx: DataFrame) -> DataFrame:
    """Fraud-labelled payments per day with payments."""
    return tx.groupBy("day").agg(count_where(_is_fraud()).alias("fraud_count"))


def peak_fraud_steps(tx: DataFrame, k: int = RULES.top_k) -> DataFrame:
    """The ``k`` hourly steps with the most fraud-labelled payments."""
    return _top_counts(tx, "step", "fraud_count", k, count_where(_is_fraud()))


def account_average(tx: DataFrame) -> DataFrame:
    """Each sender's mean payment amount (exact decimal sum, one division)."""
    return tx.groupBy("nameOrig").agg(
        (F.sum("amount").cast("double") / F.count("amount").cast("double")).alias("avg_txn")
    )


def amount_spikes(tx: DataFrame, factor: int = RULES.spike_factor) -> DataFrame:
    """Payments above ``factor`` times their sender's all-time mean amount.

    Compared exactly as ``amount * n > factor * s`` with ``n`` and ``s`` the
    sender's count and sum of amounts. The per-sender statistics are a
    partial aggregation; the join back to payments is an equi-join on the
    sender, whose hot keys adaptive execution splits across tasks.
    """
    stats = (
        tx.filter(F.col("nameOrig").isNotNull())
        .groupBy("nameOrig")
        .agg(F.count("amount").alias("_n"), F.sum("amount").alias("_s"))
    )
    return (
        tx.filter(F.col("nameOrig").isNotNull() & F.col("amount").isNotNull())
        .join(stats, "nameOrig")
        .filter(F.col("amount") * F.col("_n") > F.lit(factor) * F.col("_s"))
        .select(*tx.columns)
    )


def low_activity_accounts(tx: DataFrame, count_under: int = RULES.low_activity_under) -> DataFrame:
    """Senders with fewer than ``count_under`` payments."""
    return (
        tx.groupBy("nameOrig")
        .agg(F.count(F.lit(1)).alias("txn_count"))
        .filter(F.col("txn_count") < count_under)
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Inner equi-join on ``keys`` where NULL matches NULL; keeps left's key columns."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond).drop(*[f"_r_{k}" for k in keys])


def running_total(tx: DataFrame) -> DataFrame:
    """Each payment with its sender's running total of amounts up to its step.

    Amounts are first summed per (sender, step); the running sum is a window
    over at most one row per step of a sender, and the totals are joined back
    on (sender, step). Rows in one step share a total; a NULL step sorts last
    and so receives the sender's whole sum.
    """
    per_step = tx.groupBy("nameOrig", "step").agg(F.sum("amount").alias("_step_sum"))
    w = (
        Window.partitionBy("nameOrig")
        .orderBy(F.asc_nulls_last("step"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = per_step.select(
        "nameOrig", "step", F.sum("_step_sum").over(w).cast(MONEY_SUM).alias("running_total")
    )
    return _null_safe_join(tx.select("txn_id", "nameOrig", "step"), totals, ("nameOrig", "step"))


def amount_range(amount: str = "amount", per_octave: int = 8) -> F.Column:
    """An order-preserving coarse range of an amount: eighths of a power of two.

    Used to split one sender's payments into many window partitions; equal
    amounts always share a range, and larger amounts never get a lower one.
    """
    a = F.col(amount)
    return (
        F.when(a > 0, F.floor(F.log2(a.cast("double")) * per_octave))
        .when(a <= 0, F.lit(-(1 << 30)).cast("long"))
        .otherwise(F.lit(None).cast("long"))
    )


def amount_rank(tx: DataFrame) -> DataFrame:
    """Rank of each payment within its sender by amount, largest first, ties sharing.

    rank = 1 + rows of the sender with a strictly larger amount. Payments are first counted per sender and
    amount, so a sender that repeats one amount has one row there. Those rows are ranked within (sender, amount
    range), and counts of the higher ranges are added. NULL amounts rank after all values and share one rank.
    """
    rows = tx.select("txn_id", "nameOrig", "amount")
    amounts = rows.groupBy("nameOrig", "amount").agg(F.count(F.lit(1)).alias("_c")).withColumn("_range", amount_range())
    before = (Window.unboundedPreceding, -1)
    higher = Window.partitionBy("nameOrig").orderBy(F.desc_nulls_last("_range")).rowsBetween(*before)
    offsets = (
        amounts.groupBy("nameOrig", "_range")
        .agg(F.sum("_c").alias("_n"))
        .select("nameOrig", "_range", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_above"))
    )
    inner = Window.partitionBy("nameOrig", "_range").orderBy(F.desc_nulls_last("amount")).rowsBetween(*before)
    counted = amounts.withColumn("_inner", F.coalesce(F.sum("_c").over(inner), F.lit(0)))
    ranks = _null_safe_join(counted, offsets, ("nameOrig", "_range")).select(
        "nameOrig", "amount", (F.col("_inner") + F.col("_above") + 1).cast("int").alias("rank")
    )
    return _null_safe_join(rows, ranks, ("nameOrig", "amount")).select("txn_id", "nameOrig", "amount", "rank")


def previous_value(tx: DataFrame, column: str, keep: tuple[str, ...] = (), ids_per_part: int = 1_000_000) -> DataFrame:
    """Each payment with ``column`` of the same sender's previous payment (``prev_value``).

    Order is step (NULL last) then ``txn_id``. Payments are grouped by sender, step and range of
    ``ids_per_part`` ids, so no group has more rows than that. Inside a group a window ``lag`` finds the
    predecessor; its first row takes the last value of the sender's group before it.
    """
    group = ("nameOrig", "step", "_part")
    rows = tx.select("txn_id", "nameOrig", "step", column, *[c for c in keep if c != column]).withColumn(
        "_part", F.floor(F.col("txn_id") / ids_per_part)
    )
    in_group = Window.partitionBy(*group).orderBy("txn_id")
    last = rows.groupBy(*group).agg(F.max_by(column, "txn_id").alias("_last"))
    groups = Window.partitionBy("nameOrig").orderBy(F.asc_nulls_last("step"), "_part")
    prior = last.select(*group, F.lag("_last").over(groups).alias("_prior"))
    rows = rows.withColumns({"_lag": F.lag(column).over(in_group), "_first": F.row_number().over(in_group) == 1})
    return _null_safe_join(rows, prior, group).withColumn(
        "prev_value", F.when(F.col("_first"), F.col("_prior")).otherwise(F.col("_lag"))
    ).drop("_lag", "_first", "_prior", "_part")


def previous_amount(tx: DataFrame) -> DataFrame:
    """Each payment with the amount of the same sender's previous payment."""
    return previous_value(tx, "amount").select(
        "txn_id", "nameOrig", "amount", F.col("prev_value").cast("decimal(15,2)").alias("prev_amount")
    )


def balance_continuity_breaks(tx: DataFrame) -> DataFrame:
    """Payments whose sender balance before differs from the balance after the sender's previous payment.

    Consecutive payments of one sender (by step, then ``txn_id``) should chain
    balances; a break hints at missing or injected records. Rows without a
    previous balance or with a NULL balance are not reported.
    """
    with_prev = previous_value(tx, "newbalanceOrig", keep=("oldbalanceOrg",))
    return with_prev.filter(
        F.col("nameOrig").isNotNull()
        & F.col("prev_value").isNotNull()
        & F.col("oldbalanceOrg").isNotNull()
        & (F.col("oldbalanceOrg") != F.col("prev_value"))
    ).select(
        "txn_id",
        "nameOrig",
        "step",
        F.col("prev_value").cast("decimal(15,2)").alias("previous_newbalance"),
        "oldbalanceOrg",
        (F.col("oldbalanceOrg") - F.col("prev_value")).cast("decimal(16,2)").alias("gap"),
    )


def flag_vs_fraud(tx: DataFrame) -> DataFrame:
    """Payments per (fraud label, legacy flag) combination."""
    return tx.groupBy("isFraud", "isFlaggedFraud").agg(F.count(F.lit(1)).alias("txn_count"))


def missed_fraud(tx: DataFrame) -> DataFrame:
    """Fraud-labelled payments the legacy rule did not flag."""
    return tx.filter((F.col("isFraud") == 1) & (F.col("isFlaggedFraud") == 0))


def top_fraud_accounts(tx: DataFrame, k: int = RULES.top_k) -> DataFrame:
    """The ``k`` senders with the most fraud-labelled payments."""
    return _top_counts(tx, "nameOrig", "fraud_txn", k, count_where(_is_fraud()))


def top_destinations(tx: DataFrame, k: int = RULES.top_k) -> DataFrame:
    """The ``k`` receivers of the most payments."""
    return _top_counts(tx, "nameDest", "received_txn", k)


def transfer_cashout_chains(tx: DataFrame, max_gap_steps: int = 6) -> DataFrame:
    """Each TRANSFER followed by a CASH_OUT from the receiving account within ``max_gap_steps`` hours.

    The victim-to-mule pattern: money transferred into an account leaves it as
    cash shortly after. One row per transfer that has such a cash-out, paired
    with the first one (earliest step, then lowest ``txn_id``).

    This is an as-of interval join written as an equi-join: cash-outs are first
    reduced to one row per (account, step), and each transfer probes the
    ``max_gap_steps + 1`` steps of its window. No pair of payments is ever
    enumerated, so an account with many transfers and cash-outs costs
    transfers x window length, not transfers x cash-outs.
    """
    transfers = tx.filter(
        (F.col("type") == "TRANSFER") & F.col("nameDest").isNotNull() & F.col("step").isNotNull()
    ).select(
        F.col("txn_id").alias("transfer_id"),
        F.col("nameOrig").alias("sender"),
        F.col("nameDest").alias("account"),
        F.col("step").alias("transfer_step"),
        F.col("amount").alias("transfer_amount"),
    )
    cashouts = (
        tx.filter((F.col("type") == "CASH_OUT") & F.col("nameOrig").isNotNull() & F.col("step").isNotNull())
        .groupBy(F.col("nameOrig").alias("account"), F.col("step").alias("cashout_step"))
        .agg(F.min(F.struct("txn_id", "amount")).alias("_first"))
    )
    probes = transfers.withColumn("gap_steps", F.explode(F.sequence(F.lit(0), F.lit(max_gap_steps)))).withColumn(
        "cashout_step", F.col("transfer_step") + F.col("gap_steps")
    )
    matched = probes.join(cashouts, ["account", "cashout_step"])
    best = matched.groupBy("transfer_id").agg(
        F.min(
            F.struct(
                "gap_steps",
                F.col("_first.txn_id").alias("cashout_id"),
                F.col("_first.amount").alias("cashout_amount"),
                "sender",
                "account",
                "transfer_step",
                "cashout_step",
                "transfer_amount",
            )
        ).alias("_b")
    )
    return best.select(
        "transfer_id",
        F.col("_b.cashout_id").alias("cashout_id"),
        F.col("_b.sender").alias("sender"),
        F.col("_b.account").alias("account"),
        F.col("_b.transfer_step").alias("transfer_step"),
        F.col("_b.cashout_step").alias("cashout_step"),
        F.col("_b.gap_steps").alias("gap_steps"),
        F.col("_b.transfer_amount").alias("transfer_amount"),
        F.col("_b.cashout_amount").alias("cashout_amount"),
    )


def mule_accounts(tx: DataFrame, min_senders: int = 2, min_cashout_share: float = 0.8) -> DataFrame:
    """Account-days that collect transfers from several senders and cash most of it out.

    Per receiving account and day: transfers received, distinct senders,
    amount received, cash-outs sent from the account and their amount. Kept
    when at least ``min_senders`` distinct senders paid in and the cash-outs
    reach ``min_cashout_share`` of the amount received. Ranked by amount cashed out.

    Inbound and outbound sides are separate aggregations stacked and summed
    per (account, day), so no join is needed; distinct senders are counted in
    two aggregation levels, which stays exact and combines map-side.
    """
    inbound_pairs = (
        tx.filter((F.col("type") == "TRANSFER") & F.col("nameDest").isNotNull() & F.col("day").isNotNull())
        .groupBy(F.col("nameDest").alias("account"), "day", "nameOrig")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"))
    )
    inbound = inbound_pairs.groupBy("account", "day").agg(
        F.sum("n").alias("transfers_in"),
        F.count("nameOrig").alias("senders_in"),
        F.sum("amt").alias("amount_in"),
        F.lit(0).cast("bigint").alias("cashouts_out"),
        F.lit(None).cast("decimal(25,2)").alias("amount_out"),
    )
    outbound = (
        tx.filter((F.col("type") == "CASH_OUT") & F.col("nameOrig").isNotNull() & F.col("day").isNotNull())
        .groupBy(F.col("nameOrig").alias("account"), "day")
        .agg(
            F.lit(0).cast("bigint").alias("transfers_in"),
            F.lit(0).cast("bigint").alias("senders_in"),
            F.lit(None).cast("decimal(25,2)").alias("amount_in"),
            F.count(F.lit(1)).alias("cashouts_out"),
            F.sum("amount").alias("amount_out"),
        )
    )
    both = inbound.unionByName(outbound).groupBy("account", "day").agg(
        F.sum("transfers_in").cast("bigint").alias("transfers_in"),
        F.sum("senders_in").cast("bigint").alias("senders_in"),
        F.sum("amount_in").cast(MONEY_SUM).alias("amount_in"),
        F.sum("cashouts_out").cast("bigint").alias("cashouts_out"),
        F.sum("amount_out").cast(MONEY_SUM).alias("amount_out"),
    )
    return (
        both.filter(
            (F.col("senders_in") >= min_senders)
            & (F.col("amount_in") > 0)
            & (F.col("amount_out") >= F.col("amount_in") * F.lit(Decimal(str(min_cashout_share))))
        )
        .withColumn("cashout_share", (F.col("amount_out") / F.col("amount_in")).cast("double"))
        .orderBy(F.desc("amount_out"), "account", "day")
    )


def suspicious_sender_summary(tx: DataFrame, rules: MonitoringRules = RULES) -> DataFrame:
    """One investigation row per sender combining six monitoring signals.

    Counts of structuring days, repeated pairs, round-trip partners, amount
    spikes, balance mismatches and frauds. Each signal is aggregated by sender
    on its own, the six narrow tables are stacked and summed in one
    aggregation, and senders with no signal are dropped.
    """
    senders = tx.filter(F.col("nameOrig").isNotNull())
    metrics = ("structuring_days", "repeated_pairs", "circular_partners", "spikes", "mismatches", "frauds")

    def part(df: DataFrame, metric: str) -> DataFrame:
        return df.select(
            "nameOrig", *[(F.col("_v") if m == metric else F.lit(0).cast("bigint")).alias(m) for m in metrics]
        )

    parts = [
        part(structuring(senders, rules).groupBy("nameOrig").agg(F.count(F.lit(1)).alias("_v")), "structuring_days"),
        part(
            repeated_pairs(senders, rules.repeated_pair_count_over).groupBy("nameOrig").agg(F.count(F.lit(1)).alias("_v")),
            "repeated_pairs",
        ),
        part(round_trip_pairs(senders).groupBy("nameOrig").agg(F.count(F.lit(1)).alias("_v")), "circular_partners"),
        part(amount_spikes(senders, rules.spike_factor).groupBy("nameOrig").agg(F.count(F.lit(1)).alias("_v")), "spikes"),
        part(
            senders.groupBy("nameOrig").agg(
                count_where(F.abs("balance_error") > rules.balance_tolerance).alias("_v")
            ),
            "mismatches",
        ),
        part(senders.groupBy("nameOrig").agg(count_where(_is_fraud()).alias("_v")), "frauds"),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    summary = stacked.groupBy("nameOrig").agg(*[F.sum(m).cast("bigint").alias(m) for m in metrics])
    any_signal = None
    for m in metrics:
        term = F.col(m) > 0
        any_signal = term if any_signal is None else any_signal | term
    return summary.filter(any_signal)


# Reference SQL (DuckDB dialect) over the raw ``payments`` view.
LARGE_TRANSACTIONS_SQL = TX_CTE + "SELECT * FROM tx WHERE amount > 200000"
TOP_TRANSACTIONS_SQL = TX_CTE + "SELECT * FROM tx ORDER BY amount DESC NULLS LAST, txn_id LIMIT 10"
RISKY_TYPE_COUNTS_SQL = (
    TX_CTE + "SELECT type, count(*) AS txn_count FROM tx WHERE type IN ('TRANSFER', 'CASH_OUT') GROUP BY type"
)
STRUCTURING_SQL = (
    TX_CTE
    + """SELECT nameOrig, day, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount
FROM tx GROUP BY nameOrig, day HAVING count(*) > 5 AND sum(amount) > 200000"""
)
REPEATED_PAIRS_SQL = (
    TX_CTE
    + "SELECT nameOrig, nameDest, count(*) AS transfer_count FROM tx GROUP BY nameOrig, nameDest HAVING count(*) > 10"
)
HIGH_FREQUENCY_ACCOUNTS_SQL = (
    TX_CTE
    + "SELECT nameOrig, count(*) AS txn_count FROM tx GROUP BY nameOrig ORDER BY txn_count DESC, nameOrig NULLS LAST LIMIT 10"
)
HOURLY_VOLUME_SQL = (
    TX_CTE + "SELECT step, count(*) AS txn_count FROM tx GROUP BY step ORDER BY txn_count DESC, step NULLS LAST"
)
SENDER_MISMATCH_SQL = TX_CTE + "SELECT * FROM tx WHERE abs(balance_error) > 1"
RECEIVER_MISMATCH_SQL = TX_CTE + "SELECT * FROM tx WHERE abs(dest_balance_error) > 1"
FREQUENT_ERROR_ACCOUNTS_SQL = (
    TX_CTE
    + """SELECT nameOrig, count(*) AS error_count FROM tx WHERE abs(balance_error) > 1
GROUP BY nameOrig ORDER BY error_count DESC, nameOrig NULLS LAST"""
)
FRAUD_BY_TYPE_SQL = TX_CTE + "SELECT type, count(*) FILTER (WHERE isFraud = 1) AS fraud_count FROM tx GROUP BY type"
FRAUD_RATE_BY_TYPE_SQL = (
    TX_CTE
    + """SELECT type, 100.0 * CAST(count(*) FILTER (WHERE isFraud = 1) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS fraud_rate
FROM tx GROUP BY type"""
)
FRAUD_BY_AMOUNT_BAND_SQL = (
    TX_CTE
    + """SELECT CASE WHEN amount < 10000 THEN 'Low' WHEN amount < 100000 THEN 'Medium' ELSE 'High' END AS range,
       count(*) FILTER (WHERE isFraud = 1) AS fraud_count
FROM tx GROUP BY 1"""
)
TOP_FLOWS_SQL = (
    TX_CTE
    + """SELECT nameOrig, nameDest, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount FROM tx
GROUP BY nameOrig, nameDest ORDER BY total_amount DESC NULLS LAST, nameOrig NULLS LAST, nameDest NULLS LAST LIMIT 10"""
)
CIRCULAR_TRANSACTIONS_SQL = (
    TX_CTE
    + """SELECT t1.nameOrig, t1.nameDest FROM tx t1
JOIN tx t2 ON t1.nameOrig = t2.nameDest AND t1.nameDest = t2.nameOrig"""
)
BASIC_RISK_SCORE_SQL = (
    TX_CTE
    + """SELECT nameOrig, CAST(sum(CASE WHEN amount > 200000 THEN 2 WHEN amount > 100000 THEN 1 ELSE 0 END) AS BIGINT) AS risk_score
FROM tx GROUP BY nameOrig ORDER BY risk_score DESC"""
)
FLAG_RISK_SCORE_SQL = (
    TX_CTE
    + """SELECT nameOrig, CAST(sum(high_amount_flag + suspicious_type_flag) AS BIGINT) AS risk_score
FROM tx GROUP BY nameOrig ORDER BY risk_score DESC"""
)
DAILY_VOLUME_SQL = TX_CTE + "SELECT day, count(*) AS txn_count FROM tx GROUP BY day"
DAILY_FRAUD_SQL = TX_CTE + "SELECT day, count(*) FILTER (WHERE isFraud = 1) AS fraud_count FROM tx GROUP BY day"
PEAK_FRAUD_STEPS_SQL = (
    TX_CTE
    + """SELECT step, count(*) FILTER (WHERE isFraud = 1) AS fraud_count FROM tx GROUP BY step
ORDER BY fraud_count DESC, step NULLS LAST LIMIT 10"""
)
ACCOUNT_AVERAGE_SQL = (
    TX_CTE
    + "SELECT nameOrig, CAST(sum(amount) AS DOUBLE) / CAST(count(amount) AS DOUBLE) AS avg_txn FROM tx GROUP BY nameOrig"
)
AMOUNT_SPIKES_SQL = (
    TX_CTE
    + """, stats AS (SELECT nameOrig, count(amount) AS n, sum(amount) AS s FROM tx WHERE nameOrig IS NOT NULL GROUP BY nameOrig)
SELECT tx.* FROM tx JOIN stats USING (nameOrig) WHERE tx.amount IS NOT NULL AND tx.amount * stats.n > 3 * stats.s"""
)
LOW_ACTIVITY_ACCOUNTS_SQL = (
    TX_CTE + "SELECT nameOrig, count(*) AS txn_count FROM tx GROUP BY nameOrig HAVING count(*) < 3"
)
RUNNING_TOTAL_SQL = (
    TX_CTE
    + """SELECT txn_id, nameOrig, step,
       CAST(sum(amount) OVER (PARTITION BY nameOrig ORDER BY step ASC NULLS LAST
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(25,2)) AS running_total
FROM tx"""
)
AMOUNT_RANK_SQL = (
    TX_CTE
    + """SELECT txn_id, nameOrig, amount,
       CAST(rank() OVER (PARTITION BY nameOrig ORDER BY amount DESC NULLS LAST) AS INTEGER) AS rank
FROM tx"""
)
PREVIOUS_AMOUNT_SQL = (
    TX_CTE
    + """SELECT txn_id, nameOrig, amount,
       lag(amount) OVER (PARTITION BY nameOrig ORDER BY step ASC NULLS LAST, txn_id) AS prev_amount
FROM tx"""
)
FLAG_VS_FRAUD_SQL = (
    TX_CTE + "SELECT isFraud, isFlaggedFraud, count(*) AS txn_count FROM tx GROUP BY isFraud, isFlaggedFraud"
)
MISSED_FRAUD_SQL = TX_CTE + "SELECT * FROM tx WHERE isFraud = 1 AND isFlaggedFraud = 0"
TOP_FRAUD_ACCOUNTS_SQL = (
    TX_CTE
    + """SELECT nameOrig, count(*) FILTER (WHERE isFraud = 1) AS fraud_txn FROM tx GROUP BY nameOrig
ORDER BY fraud_txn DESC, nameOrig NULLS LAST LIMIT 10"""
)
TOP_DESTINATIONS_SQL = (
    TX_CTE
    + """SELECT nameDest, count(*) AS received_txn FROM tx GROUP BY nameDest
ORDER BY received_txn DESC, nameDest NULLS LAST LIMIT 10"""
)
SUSPICIOUS_SENDER_SUMMARY_SQL = (
    TX_CTE
    + """, s AS (SELECT * FROM tx WHERE nameOrig IS NOT NULL),
structuring AS (
    SELECT nameOrig, count(*) AS v FROM (
        SELECT nameOrig, day FROM s GROUP BY nameOrig, day HAVING count(*) > 5 AND sum(amount) > 200000
    ) GROUP BY nameOrig),
pairs AS (
    SELECT nameOrig, count(*) AS v FROM (
        SELECT nameOrig, nameDest FROM s GROUP BY nameOrig, nameDest HAVING count(*) > 10
    ) GROUP BY nameOrig),
circ AS (
    SELECT t1.nameOrig, count(DISTINCT t1.nameDest) AS v FROM s t1
    JOIN s t2 ON t1.nameOrig = t2.nameDest AND t1.nameDest = t2.nameOrig GROUP BY t1.nameOrig),
stats AS (SELECT nameOrig, count(amount) AS n, sum(amount) AS sm FROM s GROUP BY nameOrig),
spikes AS (
    SELECT s.nameOrig, count(*) AS v FROM s JOIN stats USING (nameOrig)
    WHERE s.amount IS NOT NULL AND s.amount * stats.n > 3 * stats.sm GROUP BY s.nameOrig),
base AS (
    SELECT nameOrig, count(*) FILTER (WHERE abs(balance_error) > 1) AS mismatches,
           count(*) FILTER (WHERE isFraud = 1) AS frauds
    FROM s GROUP BY nameOrig),
summary AS (
    SELECT b.nameOrig,
           CAST(coalesce(st.v, 0) AS BIGINT) AS structuring_days,
           CAST(coalesce(p.v, 0) AS BIGINT) AS repeated_pairs,
           CAST(coalesce(c.v, 0) AS BIGINT) AS circular_partners,
           CAST(coalesce(sp.v, 0) AS BIGINT) AS spikes,
           CAST(b.mismatches AS BIGINT) AS mismatches,
           CAST(b.frauds AS BIGINT) AS frauds
    FROM base b
    LEFT JOIN structuring st USING (nameOrig)
    LEFT JOIN pairs p USING (nameOrig)
    LEFT JOIN circ c USING (nameOrig)
    LEFT JOIN spikes sp USING (nameOrig))
SELECT * FROM summary
WHERE structuring_days > 0 OR repeated_pairs > 0 OR circular_partners > 0 OR spikes > 0 OR mismatches > 0 OR frauds > 0"""
)
TRANSFER_CASHOUT_CHAINS_SQL = (
    TX_CTE
    + """, t AS (SELECT txn_id, nameOrig, nameDest, step, amount FROM tx WHERE type = 'TRANSFER' AND nameDest IS NOT NULL AND step IS NOT NULL),
c AS (SELECT txn_id, nameOrig, step, amount FROM tx WHERE type = 'CASH_OUT' AND nameOrig IS NOT NULL AND step IS NOT NULL),
pairs AS (
    SELECT t.txn_id AS transfer_id, c.txn_id AS cashout_id, t.nameOrig AS sender, t.nameDest AS account,
           t.step AS transfer_step, c.step AS cashout_step, c.step - t.step AS gap_steps,
           t.amount AS transfer_amount, c.amount AS cashout_amount,
           row_number() OVER (PARTITION BY t.txn_id ORDER BY c.step, c.txn_id) AS rn
    FROM t JOIN c ON c.nameOrig = t.nameDest AND c.step BETWEEN t.step AND t.step + 6)
SELECT transfer_id, cashout_id, sender, account, transfer_step, cashout_step, CAST(gap_steps AS INTEGER) AS gap_steps,
       transfer_amount, cashout_amount
FROM pairs WHERE rn = 1"""
)
MULE_ACCOUNTS_SQL = (
    TX_CTE
    + """, inbound AS (
    SELECT nameDest AS account, day, count(*) AS transfers_in, count(DISTINCT nameOrig) AS senders_in, sum(amount) AS amount_in
    FROM tx WHERE type = 'TRANSFER' AND nameDest IS NOT NULL AND day IS NOT NULL GROUP BY nameDest, day),
outbound AS (
    SELECT nameOrig AS account, day, count(*) AS cashouts_out, sum(amount) AS amount_out
    FROM tx WHERE type = 'CASH_OUT' AND nameOrig IS NOT NULL AND day IS NOT NULL GROUP BY nameOrig, day)
SELECT i.account, i.day, i.transfers_in, i.senders_in, CAST(i.amount_in AS DECIMAL(25,2)) AS amount_in,
       o.cashouts_out, CAST(o.amount_out AS DECIMAL(25,2)) AS amount_out,
       CAST(o.amount_out AS DOUBLE) / CAST(i.amount_in AS DOUBLE) AS cashout_share
FROM inbound i JOIN outbound o USING (account, day)
WHERE i.senders_in >= 2 AND i.amount_in > 0 AND o.amount_out >= i.amount_in * 0.8
ORDER BY amount_out DESC, account, day"""
)
BALANCE_CONTINUITY_BREAKS_SQL = (
    TX_CTE
    + """SELECT txn_id, nameOrig, step, previous_newbalance, oldbalanceOrg,
       CAST(oldbalanceOrg - previous_newbalance AS DECIMAL(16,2)) AS gap
FROM (
    SELECT txn_id, nameOrig, step, oldbalanceOrg,
           lag(newbalanceOrig) OVER (PARTITION BY nameOrig ORDER BY step ASC NULLS LAST, txn_id) AS previous_newbalance
    FROM tx)
WHERE nameOrig IS NOT NULL AND previous_newbalance IS NOT NULL AND oldbalanceOrg IS NOT NULL
  AND oldbalanceOrg <> previous_newbalance"""
)
