"""Laws of the sampling and sketch queries, which have no exact reference SQL."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from txmonitor.plans import jobs


def test_qa_sample_size_and_reproducibility(spark, sf001):
    sc = jobs.blend_risk_scores(spark, sf001)
    low = sc.filter(F.col("risk_level") == "Low").count()
    sample = jobs.qa_sample(spark, sf001)
    n = sample.count()
    assert abs(n - 0.01 * low) <= 4 * math.sqrt(0.01 * low) + 1
    assert sample.filter(F.col("risk_level") != "Low").count() == 0
    again = jobs.qa_sample(spark, sf001).repartition(7)
    assert sorted(r["txn_id"] for r in again.collect()) == sorted(r["txn_id"] for r in sample.collect())


def test_sketch_quantile_rank_error(spark, sf001):
    row = jobs.approx_high_amount_quantile(spark, sf001).first()
    amounts = sorted(
        float(r["amount"]) for r in jobs.feature_matrix(spark, sf001).select("txn_id").join(
            spark.read.parquet(f"{sf001}/payments.parquet").select("txn_id", "amount"), "txn_id"
        ).collect()
        if r["amount"] is not None
    )
    n = len(amounts)
    first = amounts.index(row["cutoff"]) + 1
    last = n - amounts[::-1].index(row["cutoff"])
    target = 0.99 * n
    assert first - 0.001 * n <= target <= last + 0.001 * n
    assert row["flagged"] == sum(a > row["cutoff"] for a in amounts)
