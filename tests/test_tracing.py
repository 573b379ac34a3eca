"""Tracing of fraud proceeds against a search over single payments."""

from __future__ import annotations

import random
from decimal import Decimal

from txmonitor.operators.tracing import trace_fraud_proceeds

SCHEMA = "step int, type string, amount decimal(15,2), nameOrig string, nameDest string, isFraud int"


def in_memory(name, build):
    return build().persist()


def search(payments):
    """Trails found payment by payment, the shortest first."""
    payments = [p for p in payments if p[1] in ("TRANSFER", "CASH_OUT") and None not in (p[0], p[3], p[4])]
    length = {i: 1 for i, p in enumerate(payments) if p[5] == 1}
    level = list(length)
    while level:
        following = []
        for i in level:
            for j, p in enumerate(payments):
                if j not in length and p[3] == payments[i][4] and p[0] >= payments[i][0]:
                    length[j] = length[i] + 1
                    following.append(j)
        level = following
    found = {}
    for i, hops in length.items():
        step, _, amount, _, account, _ = payments[i]
        found.setdefault(account, []).append((step, hops, amount))
    return {
        (account, min(s for s, _, _ in on), min(h for _, h, _ in on), len(on), sum(amounts) if amounts else None)
        for account, on in found.items()
        for amounts in [[a for _, _, a in on if a is not None]]
    }


def test_matches_a_search_over_payments(spark):
    for seed in range(4):
        rng = random.Random(seed)
        accounts = [f"C{i}" for i in range(25)] + ["c1 ", None]
        payments = [
            (
                rng.choice([*range(40), None]),
                rng.choice(["TRANSFER", "CASH_OUT", "TRANSFER", "PAYMENT"]),
                rng.choice([Decimal(rng.randint(1, 900)) / 4, None]),
                rng.choice(accounts),
                rng.choice(accounts),
                rng.choice([0] * 20 + [1, None]),
            )
            for _ in range(90)
        ]
        found = trace_fraud_proceeds(spark.createDataFrame(payments, SCHEMA), in_memory)
        assert {tuple(r) for r in found.collect()} == search(payments)


def test_money_sent_before_it_arrived_is_not_traced(spark):
    # Made up for the test: B passes money on in step 1 and step 5, but receives the fraud's only in step 3.
    payments = [
        (3, "TRANSFER", Decimal(10), "A", "B", 1),
        (1, "TRANSFER", Decimal(20), "B", "C", 0),
        (5, "CASH_OUT", Decimal(30), "B", "D", 0),
    ]
    found = trace_fraud_proceeds(spark.createDataFrame(payments, SCHEMA), in_memory)
    assert {tuple(r) for r in found.collect()} == {("B", 3, 1, 1, Decimal(10)), ("D", 5, 2, 1, Decimal(30))}


def test_without_frauds_nothing_is_traced(spark):
    assert trace_fraud_proceeds(spark.createDataFrame([], SCHEMA), in_memory).count() == 0
