"""Publishing the report: its rows, sources by name, refused keys and complete versions."""

from __future__ import annotations

import pytest

from openitems.operators.quality import KeyViolation
from openitems.plans import publish
from openitems.sources import published
from openitems.sources.schema import TABLES
from openitems.sources.tables import catalog_tables, load_tables, table_path
from comparison import assert_same_rows, duck_rows
from erp_builder import doc, ledger, master, write_location


def test_matches_reference_sql(spark, sf_small):
    assert_same_rows(publish.publish_aging_report(spark, sf_small),
                     duck_rows(sf_small, publish.PUBLISH_AGING_REPORT_SQL))


def _tables(spark, amount=100, **more):
    return write_location(spark, **{
        "account_transactions": [doc(1, "C1", amount)] * 2, "general_ledger": [ledger(1, "C1", debit=70)],
        "account_master": [master("C1")]} | more)


def _open(df):
    return sorted((r.lang_code, r.CurrentBalance, r.RemainingInvoiceBalance) for r in df.collect())


def test_readers_keep_the_earlier_report_until_the_new_one_is_complete(spark, tmp_path):
    folder = str(tmp_path / "report")
    with pytest.raises(FileNotFoundError):
        published.read_published(spark, folder, publish.REPORT)
    first = _open(publish.publish_report(load_tables(spark, _tables(spark)), folder, languages=["EN", "TR", "EN"]))
    assert first == [("EN", 100, 70), ("TR", 100, 70)]
    reader = published.read_published(spark, folder, publish.REPORT)
    for broken, named in [
            ({"account_master": [master("C1"), master("C1 ", payment_term=5)]}, r"account_master .*3\|C1"),
            ({"general_ledger": [ledger(None, "C1", debit=70)]}, r"general_ledger \(ledger_id\) = NULL"),
            ({"account_transactions": [doc(1, "C1", 100), doc(1, "C1", None)]}, r"account_transactions")]:
        with pytest.raises(KeyViolation, match=named):
            publish.publish_report(load_tables(spark, _tables(spark, **broken)), folder)
    # What a writer leaves that stopped before the end.
    spark.range(3).write.parquet(f"{folder}/versions/stopped")
    assert _open(published.read_published(spark, folder, publish.REPORT)) == first
    again = _open(publish.publish_report(load_tables(spark, _tables(spark, amount=50)), folder))
    assert again == [("EN", 50, 50), ("TR", 50, 50)]
    assert _open(published.read_published(spark, folder, publish.REPORT)) == again and _open(reader) == first


def test_tables_by_name(spark):
    location = _tables(spark)
    spark.sql("CREATE DATABASE IF NOT EXISTS erp_by_name")
    try:
        for name in TABLES:
            spark.sql(f"CREATE TABLE erp_by_name.{name} USING parquet LOCATION '{table_path(location, name)}'")
        by_name = publish.report_in_languages(catalog_tables(spark, "erp_by_name"))
        assert _open(by_name) == _open(publish.report_in_languages(load_tables(spark, location)))
    finally:
        spark.sql("DROP DATABASE erp_by_name CASCADE")
