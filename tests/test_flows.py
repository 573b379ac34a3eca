"""Money flows against reference SQL and plain solutions."""

from __future__ import annotations

import numpy as np
import pytest

from tests.oracle import duck
from txmonitor.operators.cleaning import TX_CTE
from txmonitor.operators.marts import ALERT_QUEUE_SQL
from txmonitor.plans import jobs


def solved(payments: list[tuple[str, str, int]]) -> dict[str, float]:
    """Exposure of every account by a dense system of equations."""
    names = sorted({name for *ends, _ in payments for name in ends})
    at = {name: i for i, name in enumerate(names)}
    moves = np.zeros((len(names), len(names)))
    for sender, receiver, _ in payments:
        moves[at[receiver], at[sender]] += 1
    sent = moves.sum(axis=0)
    seeds = np.zeros(len(names))
    seeds[[at[receiver] for _, receiver, fraud in payments if fraud]] = 1
    if not seeds.any():
        return {}
    seeds /= seeds.sum()
    moves = np.where(sent, moves / np.where(sent, sent, 1), seeds[:, None])
    exposure = np.linalg.solve(np.eye(len(names)) - 0.85 * moves, 0.15 * seeds)
    return {name: value for name, value in zip(names, exposure.tolist()) if value > 1e-15}


def test_exposure_equals_the_solved_equations(spark, sf0001):
    payments = duck(sf0001).execute(TX_CTE + "SELECT nameOrig, nameDest, coalesce(isFraud, 0) FROM tx WHERE nameOrig IS NOT NULL AND nameDest IS NOT NULL").fetchall()
    expected = solved(payments)
    found = {row.account: row for row in jobs.fraud_exposure(spark, sf0001).collect()}
    assert found.keys() == expected.keys() and expected
    assert max(abs(found[name].exposure / value - 1) for name, value in expected.items()) < 0.01
    assert {name for name, row in found.items() if row.is_seed} == {receiver for _, receiver, fraud in payments if fraud}


def built(name, build):
    return build().checkpoint()


def plain_cases(alerts: list[tuple]) -> dict[int, int]:
    parent = {txn_id: txn_id for txn_id, *_ in alerts}

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    first = {}
    for txn_id, sender, *_ in alerts:
        if sender is not None:
            parent[root(txn_id)] = root(first.setdefault(sender, txn_id))
    for txn_id, _, receiver, *_ in alerts:
        if receiver in first:
            parent[root(txn_id)] = root(first[receiver])
    least = {}
    for txn_id in parent:
        least[root(txn_id)] = min(txn_id, least.get(root(txn_id), txn_id))
    return {txn_id: least[root(txn_id)] for txn_id in parent}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cases_link_alerts_through_accounts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    alerts = duck(data_dir).execute(f"SELECT txn_id, nameOrig, nameDest FROM ({ALERT_QUEUE_SQL})").fetchall()
    found = jobs.investigation_cases(spark, data_dir).collect()
    assert {row.txn_id: row.case_id for row in found} == plain_cases(alerts)
