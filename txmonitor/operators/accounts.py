"""How single accounts behave over time: silences, lasting changes of level, and payments sent twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txmonitor.operators.cleaning import TX_CTE


def reactivated_accounts(tx: DataFrame, least_gap: int = 168, times_usual: float = 3.0) -> DataFrame:
    """Senders that pay again after a silence that is long by their own standards.

    A gap lies between two consecutive steps in which a sender pays. A silence of ``least_gap`` steps or more counts
    if it exceeds ``times_usual`` times the median of at least two earlier gaps. Columns: nameOrig, step, gap,
    usual_gap, and txn_id and amount of the first payment after the silence.

    Payments are reduced to one row per sender and step first, so a busy sender has at most one entry per hour.
    """
    active = (
        tx.filter(F.col("nameOrig").isNotNull() & F.col("step").isNotNull())
        .groupBy("nameOrig", "step")
        .agg(F.min(F.struct("txn_id", "amount")).alias("first"))
        .groupBy("nameOrig")
        .agg(F.sort_array(F.collect_list(F.struct("step", "first"))).alias("active"))
        .filter(F.size("active") >= 4)
    )
    gaps = F.transform(
        F.sequence(F.lit(1), F.size("active") - 1), lambda i: F.get("active", i)["step"] - F.get("active", i - 1)["step"]
    )
    long_gaps = F.filter(F.sequence(F.lit(2), F.size("gaps") - 1), lambda i: F.get("gaps", i) >= least_gap)
    silent = active.withColumn("gaps", gaps).withColumn("at", F.explode(long_gaps))
    earlier = F.sort_array(F.slice("gaps", 1, F.col("at")))
    usual = (F.get("earlier", ((F.col("at") - 1) / 2).cast("int")) + F.get("earlier", (F.col("at") / 2).cast("int"))) / 2
    return (
        silent.withColumn("earlier", earlier)
        .select("nameOrig", F.get("active", F.col("at") + 1).alias("payment"), F.get("gaps", F.col("at")).alias("gap"), usual.alias("usual_gap"))
        .filter(F.col("gap") > times_usual * F.col("usual_gap"))
        .select("nameOrig", "payment.step", "gap", "usual_gap", "payment.first.txn_id", "payment.first.amount")
    )


def account_behaviour_changes(tx: DataFrame, limit: float = 1.36) -> DataFrame:
    """Senders whose payments moved to another level, by the cumulative sums of their logarithmic amounts.

    A sender's payments are taken in order of step and txn_id. The statistic is the largest distance of the running
    sum from its expected share, divided by the deviation and the root of the number of payments. Above ``limit``,
    which 5% of long unchanged series exceed, the sender has changed. Columns: nameOrig, payments, change_step,
    mean_before, mean_after, statistic.

    Running sums are those of the sender's earlier steps plus those within the step, so no task sorts all payments of
    a busy sender.
    """
    rows = tx.filter(F.col("nameOrig").isNotNull() & F.col("step").isNotNull() & F.col("amount").isNotNull()).select(
        "nameOrig", "step", "txn_id", "amount", F.ln(F.col("amount").cast("double")).alias("x")
    )
    steps = rows.groupBy("nameOrig", "step").agg(F.count("*").alias("n"), F.sum("x").alias("x"), F.sum("amount").alias("amount"))
    earlier = Window.partitionBy("nameOrig").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    before = steps.select(
        "nameOrig",
        "step",
        *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("n", "x", "amount")),
        F.lead("step").over(Window.partitionBy("nameOrig").orderBy("step")).alias("next_step"),
        F.col("n").alias("n_step"),
    )
    senders = (
        rows.groupBy("nameOrig")
        .agg(F.count("*").alias("payments"), F.avg("x").alias("mean"), F.stddev_pop("x").alias("deviation"), F.sum("amount").alias("total"), F.min("amount").alias("least"), F.max("amount").alias("most"))
        .filter("most > least")
    )
    within = Window.partitionBy("nameOrig", "step").orderBy("txn_id").rowsBetween(Window.unboundedPreceding, 0)
    running = (
        rows.withColumns({"k": F.count("*").over(within), "x_sum": F.sum("x").over(within), "amount_sum": F.sum("amount").over(within)})
        .join(before, ["nameOrig", "step"])
        .select(
            "nameOrig",
            (F.col("k") + F.col("n_before")).alias("k"),
            (F.col("x_sum") + F.col("x_before")).alias("x_sum"),
            (F.col("amount_sum") + F.col("amount_before")).alias("amount_sum"),
            F.when(F.col("k") < F.col("n_step"), F.col("step")).otherwise(F.col("next_step")).alias("change_step"),
        )
        .filter("change_step IS NOT NULL")
        .join(senders, "nameOrig")
    )
    distance = F.abs(F.col("x_sum") - F.col("k") * F.col("mean")) / (F.col("deviation") * F.sqrt("payments"))
    return (
        running.withColumn("statistic", distance)
        .groupBy("nameOrig", "payments", "total")
        .agg(F.max(F.struct("statistic", (-F.col("k")).alias("behind"), "change_step", "amount_sum")).alias("top"))
        .filter(F.col("top.statistic") > limit)
        .select(
            "nameOrig",
            "payments",
            "top.change_step",
            (F.col("top.amount_sum").cast("double") / -F.col("top.behind")).alias("mean_before"),
            ((F.col("total") - F.col("top.amount_sum")).cast("double") / (F.col("payments") + F.col("top.behind"))).alias("mean_after"),
            "top.statistic",
        )
    )


def _halves(name: Column) -> Column:
    """Keys of which two names share at least one if one inserted, deleted or replaced character makes them equal.

    That character lies outside the first or the last five characters of both names, or of shorter names, outside
    the first or the last half of the shorter one.
    """

    def part(shorter: Column, side: str) -> Column:
        size = F.least(F.lit(5), (shorter / 2).cast("int"))
        text = F.substr(name, F.lit(1), size) if side == "first" else F.right(name, size)
        return F.concat(F.lit(side), size.cast("string"), F.lit(":"), text)

    length = F.char_length(name)
    return F.array_distinct(F.array(*(part(F.greatest(length - less, F.lit(0)), side) for less in (0, 1) for side in ("first", "last"))))


def resent_payments(tx: DataFrame, steps: int = 24, percent: int = 1) -> DataFrame:
    """Pairs of payments of a sender that are probably the same one, sent again with small changes.

    Both go to receivers whose names are equal or one character apart, at most ``steps`` apart, with amounts that
    differ by at most ``percent`` of the greater one. Outer spaces of names don't count. Columns: first_txn_id,
    resent_txn_id, nameOrig, step_gap, amount_change.

    Payments meet by sender, stretch of time, range of amounts and half of the receiver's name, so also a busy
    sender's payments are spread over many small groups.
    """
    width, ratio = 3 * steps, 1.1
    known = F.col("step").isNotNull() & F.col("amount").isNotNull() & F.col("nameOrig").isNotNull() & F.col("nameDest").isNotNull()
    rows = tx.filter(known).select("txn_id", "step", F.trim("nameOrig").alias("nameOrig"), F.trim("nameDest").alias("receiver"), "amount")
    value, near = F.col("amount").cast("double"), 1 - (percent + 0.001) / 100
    band = lambda x: F.floor(F.ln(x) / F.ln(F.lit(ratio)))
    stretch = lambda step: F.floor(step / width)
    earlier = rows.select("*", stretch(F.col("step")).alias("stretch"), band(value).alias("band"), F.explode(_halves(F.col("receiver"))).alias("half"))
    later = (
        rows.select("*", F.explode(F.array_distinct(F.array(stretch(F.col("step") - steps), stretch(F.col("step"))))).alias("stretch"))
        .select("*", F.explode(F.array_distinct(F.array(band(value * near), band(value), band(value / near)))).alias("band"))
        .select("*", F.explode(_halves(F.col("receiver"))).alias("half"))
    )
    a, b = earlier.alias("a"), later.alias("b")
    in_order = (F.col("a.step") < F.col("b.step")) | ((F.col("a.step") == F.col("b.step")) & (F.col("a.txn_id") < F.col("b.txn_id")))
    alike = F.abs(F.col("a.amount") - F.col("b.amount")) * 100 <= percent * F.greatest("a.amount", "b.amount")
    one_edit = F.levenshtein("a.receiver", "b.receiver", 1) >= 0
    same = [F.col(f"a.{name}") == F.col(f"b.{name}") for name in ("nameOrig", "stretch", "band", "half")]
    pairs = a.join(b, [*same, in_order, F.col("b.step") - F.col("a.step") <= steps, alike, one_edit])
    return pairs.select(
        F.col("a.txn_id").alias("first_txn_id"),
        F.col("b.txn_id").alias("resent_txn_id"),
        F.col("a.nameOrig").alias("nameOrig"),
        (F.col("b.step") - F.col("a.step")).alias("step_gap"),
        (F.col("b.amount") - F.col("a.amount")).cast("decimal(15,2)").alias("amount_change"),
    ).distinct()


#: DuckDB over ``payments``: what :func:`reactivated_accounts` returns.
REACTIVATED_ACCOUNTS_SQL = (
    TX_CTE
    + """, active AS (
  SELECT nameOrig, step, min(txn_id) AS txn_id, arg_min(amount, txn_id) AS amount
  FROM (SELECT nameOrig, step, txn_id, coalesce(amount, -1) AS amount FROM tx) WHERE nameOrig IS NOT NULL AND step IS NOT NULL GROUP BY ALL
), gaps AS (
  SELECT *, step - lag(step) OVER (PARTITION BY nameOrig ORDER BY step) AS gap FROM active
), usual AS (
  SELECT *, median(gap) OVER earlier AS usual_gap, count(gap) OVER earlier AS known
  FROM gaps WINDOW earlier AS (PARTITION BY nameOrig ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT nameOrig, step, gap, CAST(usual_gap AS DOUBLE) AS usual_gap, txn_id, nullif(amount, -1) AS amount
FROM usual WHERE gap >= 168 AND known >= 2 AND gap > 3 * usual_gap"""
)

#: DuckDB over ``payments``: what :func:`account_behaviour_changes` returns.
ACCOUNT_BEHAVIOUR_CHANGES_SQL = (
    TX_CTE
    + """, x AS (
  SELECT nameOrig, step, txn_id, amount, ln(CAST(amount AS DOUBLE)) AS x
  FROM tx WHERE nameOrig IS NOT NULL AND step IS NOT NULL AND amount IS NOT NULL
), series AS (
  SELECT nameOrig, lead(step) OVER w AS change_step, row_number() OVER w AS k, count(*) OVER p AS n, sum(x) OVER w AS running,
         avg(x) OVER p AS m, stddev_pop(x) OVER p AS s, min(amount) OVER p AS least, max(amount) OVER p AS most,
         sum(amount) OVER w AS before, sum(amount) OVER p AS total
  FROM x WINDOW w AS (PARTITION BY nameOrig ORDER BY step, txn_id ROWS UNBOUNDED PRECEDING), p AS (PARTITION BY nameOrig)
), distances AS (
  SELECT *, abs(running - k * m) / (s * sqrt(n)) AS d FROM series WHERE k < n AND most > least
), top AS (
  SELECT nameOrig, first(k ORDER BY d DESC, k) AS k, max(d) AS d FROM distances GROUP BY nameOrig
)
SELECT nameOrig, n AS payments, change_step, CAST(before AS DOUBLE) / k AS mean_before,
       CAST(total - before AS DOUBLE) / (n - k) AS mean_after, top.d AS statistic
FROM distances JOIN top USING (nameOrig, k) WHERE top.d > 1.36"""
)

#: DuckDB over ``payments``: what :func:`resent_payments` returns.
RESENT_PAYMENTS_SQL = (
    TX_CTE
    + """, p AS (
  SELECT txn_id, step, amount, trim(nameOrig, ' ') AS nameOrig, trim(nameDest, ' ') AS receiver
  FROM tx WHERE step IS NOT NULL AND amount IS NOT NULL AND nameOrig IS NOT NULL AND nameDest IS NOT NULL
)
SELECT a.txn_id AS first_txn_id, b.txn_id AS resent_txn_id, a.nameOrig, b.step - a.step AS step_gap,
       CAST(b.amount - a.amount AS DECIMAL(15,2)) AS amount_change
FROM p a JOIN p b ON a.nameOrig = b.nameOrig AND b.step BETWEEN a.step AND a.step + 24
  AND (a.step < b.step OR a.txn_id < b.txn_id) AND abs(a.amount - b.amount) * 100 <= greatest(a.amount, b.amount)
WHERE abs(length(a.receiver) - length(b.receiver)) <= 1 AND levenshtein(a.receiver, b.receiver) <= 1"""
)
