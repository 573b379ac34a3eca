"""Round trips of the readers and writers."""

from __future__ import annotations

from txmonitor import schema
from txmonitor.plans import jobs
from txmonitor.sources import sinks, tables


def test_preview_is_ordered_and_bounded(spark, sf0001):
    rows = tables.preview(tables.read_payments(spark, sf0001), 5).collect()
    ids = [r["txn_id"] for r in rows]
    assert len(ids) == 5 and ids == sorted(ids)


def test_snapshot_and_scored_round_trip(spark, sf0001, tmp_path):
    sc = jobs.blend_risk_scores(spark, sf0001)
    copy = tables.snapshot_table(sc, str(tmp_path / "scored"))
    back = tables.read_scored(spark, str(tmp_path / "scored"))
    assert back.columns == list(schema.SCORED_COLUMNS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, sc.collect())) == sorted(map(tuple, copy.collect()))


def test_csv_export_reads_back_with_schema(spark, sf0001, tmp_path):
    raw = tables.read_payments(spark, sf0001).select(*schema.ROW_COLUMNS[1:])
    sinks.export_csv(raw, str(tmp_path / "csv"))
    back = tables.read_payments_csv(spark, str(tmp_path / "csv"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, raw.collect()), key=str)


def test_json_record_round_trip(spark, tmp_path):
    record = {"recommended_threshold": 0.06, "kpi_alert_tiers": {"LOW": "auto-approve"}, "alerts": 12}
    sinks.write_record(spark, record, str(tmp_path / "rules"))
    assert sinks.read_record(spark, str(tmp_path / "rules")) == record


def test_pipeline_runner_writes_results(spark, sf0001, tmp_path):
    from txmonitor.plans import pipeline

    assert all(hasattr(pipeline.jobs, n) for n in pipeline.ORDER)
    out = str(tmp_path / "reports")
    secs = pipeline.run(spark, sf0001, out, ["structuring", "daily_volume"])
    assert set(secs) == {"structuring", "daily_volume"}
    assert spark.read.parquet(f"{out}/daily_volume").count() > 0
