"""Curated loading and the per-date report: results, resumability and complete partitions."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from openitems.plans import batch
from openitems.sources import curated
from openitems.sources.tables import load_tables
from comparison import assert_same_rows, duck_rows


def test_load_erp_tables_matches_sql(spark, odd):
    assert_same_rows(curated.load_erp_tables(spark, odd), duck_rows(odd, curated.LOAD_ERP_TABLES_SQL))


def test_load_rerun_rewrites_instead_of_appending(spark, sf_small):
    first = {r["table_name"]: r["rows_written"] for r in curated.load_erp_tables(spark, sf_small).collect()}
    second = {r["table_name"]: r["rows_written"] for r in curated.load_erp_tables(spark, sf_small).collect()}
    assert first == second


def test_report_by_dates_matches_sql(spark, sf_small):
    dates = [dt.date(2025, 3, 31), dt.date(2025, 6, 30)]
    got = batch.aging_report_by_dates(spark, sf_small, dates)
    assert_same_rows(got, duck_rows(sf_small, batch.aging_report_by_dates_sql(dates)))


def test_report_by_dates_resumes_only_missing_dates(spark, sf_small):
    target = tempfile.mkdtemp(prefix="by-dates-")
    t = load_tables(spark, sf_small)
    d1, d2, d3 = dt.date(2025, 1, 31), dt.date(2025, 2, 28), dt.date(2025, 3, 31)
    batch.write_report_by_dates(t, target, [d1, d2])
    stamp = {n: os.path.getmtime(os.path.join(target, n)) for n in os.listdir(target)
             if n.startswith("report_date=")}
    # A repeated date counts once; finished dates are not rewritten.
    batch.write_report_by_dates(t, target, [d1, d2, d2, d3])
    assert batch.finished_dates(spark, target) == {d1, d2, d3}
    for name, when in stamp.items():
        assert os.path.getmtime(os.path.join(target, name)) == when
    counts = {r["report_date"]: r["count"] for r in
              batch.read_report_by_dates(spark, target, [d1, d2, d3]).groupBy("report_date").count().collect()}
    assert len(set(counts.values())) == 1
