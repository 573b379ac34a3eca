"""Property tests of cleaning: brute-force agreement and idempotence on random rows."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from txmonitor import schema
from txmonitor.operators import cleaning

ROW_SCHEMA = (
    "txn_id bigint, step int, type string, amount decimal(15,2), nameOrig string, oldbalanceOrg decimal(15,2), "
    "newbalanceOrig decimal(15,2), nameDest string, oldbalanceDest decimal(15,2), newbalanceDest decimal(15,2), "
    "isFraud int, isFlaggedFraud int"
)

payment = st.tuples(
    st.one_of(st.none(), st.integers(1, 3)),
    st.sampled_from([None, "TRANSFER", " cash_out ", "Payment", "REFUND", "", "DEBIT\t"]),
    st.one_of(st.none(), st.sampled_from([Decimal("-1.00"), Decimal("0.00"), Decimal("5.00"), Decimal("7.25")])),
    st.sampled_from([None, "C1", "C2"]),
    st.sampled_from([None, "M1", "C1"]),
    st.sampled_from([None, 0, 1]),
)


def rows_of(draw):
    return [
        (i + 1, s, t, a, o, Decimal("1.00"), Decimal("0.00"), d, Decimal("0.00"), Decimal("0.00"), f, 0)
        for i, (s, t, a, o, d, f) in enumerate(draw)
    ]


def brute_force_tx(rows):
    kept = {}
    for r in rows:
        txn_id, step, typ, amount = r[0], r[1], r[2], r[3]
        norm = None if typ is None else typ.upper().strip(" ")
        if amount is not None and amount <= 0:
            continue
        key = (step, r[4], r[7], amount)
        if key not in kept or txn_id < kept[key][0]:
            kept[key] = (txn_id, norm)
    return sorted(kept.values())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payment, min_size=1, max_size=25))
def test_clean_transactions_matches_brute_force_and_is_idempotent(spark, draw):
    rows = rows_of(draw)
    raw = spark.createDataFrame(rows, ROW_SCHEMA)
    tx = cleaning.clean_transactions(raw)
    got = sorted((r["txn_id"], r["type"]) for r in tx.collect())
    assert got == brute_force_tx(rows)
    again = cleaning.clean_transactions(tx.select(*schema.ROW_COLUMNS))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in tx.collect())
    dup = cleaning.duplicate_counts(cleaning.enriched_rows(raw))
    singles = dup.filter("dup_count = 1").count()
    groups = dup.filter("dup_count > 1").select(*[c for c in ("step", "nameOrig", "nameDest", "amount")]).distinct().count()
    assert singles + groups == tx.count()


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payment, min_size=1, max_size=25))
def test_exact_dedup_keeps_lowest_id_per_payload(spark, draw):
    rows = rows_of(draw)
    copies = rows + [(r[0] + 1000,) + r[1:] for r in rows[::2]]
    px = cleaning.dedup_exact(spark.createDataFrame(copies, ROW_SCHEMA))
    expected = {}
    for r in copies:
        expected[r[1:]] = min(expected.get(r[1:], r[0]), r[0])
    assert sorted(r["txn_id"] for r in px.collect()) == sorted(expected.values())
    profile = cleaning.load_profile(spark.createDataFrame(copies, ROW_SCHEMA)).first()
    assert profile["raw_rows"] == len(copies) and profile["clean_rows"] == len(expected)


def test_only_repeated_keys_are_compared(spark):
    payment = (5, "PAYMENT", Decimal("10.00"), "C1", None, None, "M1", None, None, 0, 0)
    rows = [(i, i, *payment[1:]) for i in range(1, 30)] + [(40, 7, *payment[1:]), (41, None, *payment[1:]), (42, None, *payment[1:])]
    kept = {}

    def keep(name, build):
        return kept.setdefault(name, build())

    tx = cleaning.clean_transactions(spark.createDataFrame(rows, ROW_SCHEMA), keep)
    assert sorted(r["txn_id"] for r in tx.collect()) == [*range(1, 30), 41]
    assert kept["tx_repeated"].count() == 2
    px = cleaning.dedup_exact(spark.createDataFrame(rows, ROW_SCHEMA), keep)
    assert sorted(r["txn_id"] for r in px.collect()) == [*range(1, 30), 41]
    assert kept["px_repeated"].count() == 2


def test_rows_with_unique_keys_are_not_shuffled_however_many_keys_repeat(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if the table of repeated keys were too large to send around
    try:
        rows = spark.range(0, 2000, 1, 4).selectExpr("id", "IF(id < 200, id % 100, id) AS k", "spark_partition_id() AS was").localCheckpoint()
        single, repeated = cleaning.by_repetition(rows, ["k"], lambda name, build: build().localCheckpoint(), "ids")
        found = single.selectExpr("id", "was", "spark_partition_id() AS now").collect()
        assert sorted(r["id"] for r in found) == list(range(200, 2000))
        assert sum(r["was"] != r["now"] for r in found) < 20
        assert sorted(r["id"] for r in repeated.collect()) == list(range(200))
    finally:
        spark.conf.set(threshold, before)
