"""Hand-worked monitoring cases and brute-force checks of the skew-safe window rewrites."""

from __future__ import annotations

import random
from decimal import Decimal

import pandas as pd

from txmonitor import schema
from txmonitor.operators import monitoring as m
from txmonitor.operators.cleaning import with_derived_columns

ROW_SCHEMA = (
    "txn_id bigint, step int, type string, amount decimal(15,2), nameOrig string, oldbalanceOrg decimal(15,2), "
    "newbalanceOrig decimal(15,2), nameDest string, oldbalanceDest decimal(15,2), newbalanceDest decimal(15,2), "
    "isFraud int, isFlaggedFraud int"
)


def tx(spark, rows):
    """rows: (txn_id, step, sender, receiver, amount) with everything else filled in."""
    full = [
        (i, s, "TRANSFER", None if a is None else Decimal(str(a)), o, Decimal("0"), Decimal("0"), d, Decimal("0"), Decimal("0"), 0, 0)
        for i, s, o, d, a in rows
    ]
    return with_derived_columns(spark.createDataFrame(full, ROW_SCHEMA)).select(*schema.TX_COLUMNS)


def by_id(df, col):
    return {r["txn_id"]: r[col] for r in df.collect()}


def test_top_transactions_puts_null_amounts_last(spark):
    df = tx(spark, [(1, 1, "A", "B", None), (2, 1, "A", "B", 5), (3, 1, "A", "B", 9)])
    assert [r["txn_id"] for r in m.top_transactions(df, 2).collect()] == [3, 2]


def test_running_total_shares_step_totals_and_puts_null_step_last(spark):
    df = tx(spark, [(1, 1, "A", "B", 10), (2, 1, "A", "B", 20), (3, 2, "A", "B", 5), (4, None, "A", "B", 1), (5, 3, "A", "B", None)])
    got = by_id(m.running_total(df), "running_total")
    assert got == {1: Decimal("30.00"), 2: Decimal("30.00"), 3: Decimal("35.00"), 4: Decimal("36.00"), 5: Decimal("35.00")}


def test_previous_amount_crosses_steps(spark):
    df = tx(spark, [(1, 1, "A", "B", 10), (2, 1, "A", "B", 20), (3, 2, "A", "B", 5), (4, None, "A", "B", 1)])
    got = by_id(m.previous_amount(df), "prev_amount")
    assert got == {1: None, 2: Decimal("10.00"), 3: Decimal("20.00"), 4: Decimal("5.00")}


def test_one_sender_with_one_step_and_one_amount(spark):
    random.seed(5)
    ids = random.sample(range(1, 400), 120)
    df = tx(spark, [(i, 7, "A", "B", 3 if i % 5 else i) for i in ids] + [(i + 500, None, None, "B", 3) for i in ids]).repartition(5)
    amounts = {i: Decimal(3 if i % 5 else i) for i in ids}
    before = dict(zip(sorted(ids), [None, *(amounts[i] for i in sorted(ids))]))
    found = by_id(m.previous_value(df, "amount", ids_per_part=16), "prev_value")
    assert len(found) == 240 and {i: found[i] for i in ids} == before
    ranks = by_id(m.amount_rank(df), "rank")
    assert {i: ranks[i] for i in ids} == {i: 1 + sum(other > amounts[i] for other in amounts.values()) for i in ids}
    assert {ranks[i + 500] for i in ids} == {1}


def test_amount_rank_ties_and_nulls(spark):
    df = tx(spark, [(1, 1, "A", "B", 9), (2, 1, "A", "B", 9), (3, 1, "A", "B", 5), (4, 1, "A", "B", None)])
    assert by_id(m.amount_rank(df), "rank") == {1: 1, 2: 1, 3: 3, 4: 4}


def test_structuring_needs_count_and_total(spark):
    rows = [(i, 30, "S1", "X", 50000) for i in range(5)]
    rows += [(10 + i, 30, "S2", "X", 25000) for i in range(8)]
    rows += [(20 + i, 30, "S3", "X", 40000) for i in range(6)]
    assert [r["nameOrig"] for r in m.structuring(tx(spark, rows)).collect()] == ["S3"]


def test_basic_risk_score_points(spark):
    df = tx(spark, [(1, 1, "A", "B", 100000), (2, 1, "A", "B", 200000), (3, 1, "A", "B", 200000.01)])
    assert m.basic_risk_score(df).first()["risk_score"] == 3


def test_amount_spikes_compare_exactly(spark):
    rows = [(i, 1, "A", "X", a) for i, a in enumerate([1, 1, 1, 9])]
    rows += [(10 + i, 1, "B", "X", a) for i, a in enumerate([1, 1, 1, 10])]
    assert [r["txn_id"] for r in m.amount_spikes(tx(spark, rows)).collect()] == [13]


def test_circular_transactions_expand_pairings(spark):
    rows = [(1, 1, "A", "B", 1), (2, 2, "A", "B", 1), (3, 1, "B", "A", 1), (4, 2, "B", "A", 1), (5, 3, "B", "A", 1)]
    rows += [(6, 1, "C", "C", 1), (7, 2, "C", "C", 1), (8, 1, None, "A", 1)]
    out = m.circular_transactions(tx(spark, rows), chunk_rows=4).collect()
    counts = pd.Series([(r["nameOrig"], r["nameDest"]) for r in out]).value_counts().to_dict()
    assert counts == {("A", "B"): 6, ("B", "A"): 6, ("C", "C"): 4}


def test_window_rewrites_match_brute_force_with_a_hot_sender(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        sender = "HOT" if rnd.random() < 0.4 else (None if rnd.random() < 0.02 else f"C{rnd.randint(1, 60)}")
        step = None if rnd.random() < 0.03 else rnd.randint(1, 40)
        amount = None if rnd.random() < 0.03 else rnd.choice([rnd.randint(1, 5) * 1000, round(rnd.uniform(0.5, 5e6), 2)])
        rows.append((i, step, sender, "D", amount))
    df = tx(spark, rows)
    pdf = pd.DataFrame(
        [(i, s, o, d, None if a is None else Decimal(str(a)).quantize(Decimal("0.01"))) for i, s, o, d, a in rows],
        columns=["txn_id", "step", "nameOrig", "nameDest", "amount"],
    ).astype({"amount": object})
    pdf["sender"] = pdf["nameOrig"].fillna("<null>")

    expect_rank, expect_total, expect_prev = {}, {}, {}
    for _, g in pdf.groupby("sender"):
        values = [a for a in g["amount"] if isinstance(a, Decimal)]
        for r in g.itertuples():
            has = isinstance(r.amount, Decimal)
            expect_rank[r.txn_id] = (1 + sum(v > r.amount for v in values)) if has else 1 + len(values)
            upto = g if pd.isna(r.step) else g[g["step"].notna() & (g["step"] <= r.step)]
            vals = [a for a in upto["amount"] if isinstance(a, Decimal)]
            expect_total[r.txn_id] = sum(vals) if vals else None
        ordered = sorted(g.itertuples(), key=lambda r: (pd.isna(r.step), r.step if pd.notna(r.step) else 0, r.txn_id))
        prev = None
        for k, r in enumerate(ordered):
            expect_prev[r.txn_id] = None if k == 0 else prev
            prev = r.amount if isinstance(r.amount, Decimal) else None
    assert by_id(m.amount_rank(df), "rank") == expect_rank
    assert by_id(m.running_total(df), "running_total") == expect_total
    assert by_id(m.previous_amount(df), "prev_amount") == expect_prev
