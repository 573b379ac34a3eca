"""Profiles, features and star-schema tables against reference SQL."""

from __future__ import annotations

import pytest

from tests.oracle import compare
from txmonitor.operators import features as fe, marts as mt, profiling as pr
from txmonitor.plans import jobs

CASES = {
    "class_distribution": (jobs.class_distribution, pr.CLASS_DISTRIBUTION_SQL),
    "type_distribution": (jobs.type_distribution, pr.TYPE_DISTRIBUTION_SQL),
    "ranked_fraud_rate": (jobs.ranked_fraud_rate, pr.RANKED_FRAUD_RATE_SQL),
    "amount_histogram": (jobs.amount_histogram, pr.AMOUNT_HISTOGRAM_SQL),
    "correlation_matrix": (jobs.correlation_matrix, pr.CORRELATION_MATRIX_SQL),
    "high_amount_quantile": (jobs.high_amount_quantile, fe.HIGH_AMOUNT_QUANTILE_SQL),
    "feature_matrix": (jobs.feature_matrix, fe.FEATURE_MATRIX_SQL),
    "publish_star_schema": (jobs.publish_star_schema, mt.FACT_TRANSACTIONS_SQL),
    "star_view": (jobs.star_view, mt.STAR_VIEW_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    ok, msg = compare(job(spark, data_dir), sql, data_dir, digits=9)
    assert ok, f"{name} on {folder}: {msg}"
