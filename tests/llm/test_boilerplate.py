from __future__ import annotations

import os

import duckdb

from txmonitor.llm import boilerplate


def test_equals_reference_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        path = os.path.join(folder, "pages.parquet")
        found = {tuple(r) for r in boilerplate.drop_site_lines(spark.read.parquet(path)).collect()}
        with duckdb.connect() as db:
            db.execute(f"CREATE VIEW pages AS SELECT * FROM '{path}'")
            expected = set(db.execute(boilerplate.SITE_LINES_SQL).fetchall())
        assert found == expected
        assert sum(row[3] for row in found) > 0


def test_lines_of_a_site_and_odd_pages(spark):
    rows = [(i, "http://a.b/x", f"<nav>Menu</nav><p>text {i}</p>", "x") for i in range(5)]
    rows += [(9, "http://one.page/", "<p>Menu</p>", "x"), (None, None, "<p>Menu</p>", None), (7, "http://a.b", None, "x")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, host string")
    found = {(r.page_id, r.text, r.n_dropped) for r in boilerplate.drop_site_lines(pages).collect()}
    assert found == {(i, f"text {i}", 1) for i in range(5)} | {(9, "Menu", 0), (None, "Menu", 0), (7, "", 0)}
    assert boilerplate.drop_site_lines(pages.limit(0)).count() == 0
