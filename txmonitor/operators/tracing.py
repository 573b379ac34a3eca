"""Following the money of known frauds through later payments."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmonitor import config


def trace_fraud_proceeds(tx: DataFrame, keep: Callable[[str, Callable[[], DataFrame]], DataFrame]) -> DataFrame:
    """Every account that receives a payment on a trail from a fraud, with the earliest step and fewest payments.

    A trail starts with a fraud-labelled TRANSFER or CASH_OUT; each further one is sent by the receiver of the one
    before, in the same or a later step. Columns: account, first_step, hops, traced_payments (those on any trail to
    the account) and traced_amount. Rows without a step, a sender or a receiver take no part.

    Accounts hold the earliest step at which money reached them. In each pass, accounts reached earlier than known
    before pass money on, until none is; an account's first pass is its fewest payments from a fraud. Payments are
    reduced to one row per sender, receiver and step first. ``keep(name, build)`` writes a table and returns it as
    stored, which ends its lineage and lets an interrupted trace go on with its last pass.
    """
    moves = keep("proceeds_moves", lambda: _moves(tx))
    reached = keep(
        "proceeds_pass_1",
        lambda: moves.filter(F.col("frauds") > 0)
        .groupBy(F.col("receiver").alias("account"))
        .agg(F.min("step").alias("first_step"))
        .select("account", "first_step", F.lit(1).alias("hops"), F.lit(True).alias("moved")),
    )
    passes = 1
    while not reached.filter("moved").isEmpty():
        passes += 1
        reached = keep(f"proceeds_pass_{passes}", lambda known=reached, hops=passes: _pass_on(known, moves, hops))

    sender = reached.select(F.col("account").alias("sender"), F.col("first_step").alias("since"))
    onward = F.coalesce(F.col("step") >= F.col("since"), F.lit(False))
    traced = (
        moves.join(sender, "sender", "left")
        .select(
            F.col("receiver").alias("account"),
            F.when(onward, F.col("payments")).otherwise(F.col("frauds")).alias("n"),
            F.when(onward, F.col("total")).otherwise(F.col("fraud_total")).alias("amount"),
        )
        .filter(F.col("n") > 0)
        .groupBy("account")
        .agg(F.sum("n").alias("traced_payments"), F.sum("amount").cast("decimal(25,2)").alias("traced_amount"))
    )
    return reached.select("account", "first_step", "hops").join(traced, "account")


def _moves(tx: DataFrame) -> DataFrame:
    """Payments that move money out, added up per sender, receiver and step."""
    fraud = F.col("isFraud") == 1
    ends_known = F.col("step").isNotNull() & F.col("nameOrig").isNotNull() & F.col("nameDest").isNotNull()
    return (
        tx.filter(F.col("type").isin(*config.SUSPICIOUS_TYPES) & ends_known)
        .groupBy(F.col("nameOrig").alias("sender"), F.col("nameDest").alias("receiver"), "step")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount").alias("total"),
            F.count(F.when(fraud, 1)).alias("frauds"),
            F.sum(F.when(fraud, F.col("amount"))).alias("fraud_total"),
        )
    )


def _pass_on(reached: DataFrame, moves: DataFrame, hops: int) -> DataFrame:
    """One more payment from every account that ``moved``: reached for the first time, or earlier than before."""
    senders = reached.filter("moved").select(F.col("account").alias("sender"), "first_step")
    arrivals = (
        moves.join(senders, "sender")
        .filter(F.col("step") >= F.col("first_step"))
        .groupBy(F.col("receiver").alias("account"))
        .agg(F.min("step").alias("first_step"))
    )
    known = reached.select("account", "first_step", "hops", F.col("first_step").alias("before"))
    new = arrivals.select("account", "first_step", F.lit(hops).alias("hops"), F.lit(None).cast("int").alias("before"))
    merged = known.unionByName(new).groupBy("account").agg(
        F.min("first_step").alias("first_step"), F.min("hops").alias("hops"), F.min("before").alias("before")
    )
    earlier = F.col("before").isNull() | (F.col("first_step") < F.col("before"))
    return merged.select("account", "first_step", "hops", earlier.alias("moved"))
