"""Jobs read only the tables and columns behind what they return."""

from __future__ import annotations

from openitems.plans import audits, exposure, report
from openitems.sources.tables import ErpTables


def test_aging_buckets_read_no_lookups(spark, sf_small, monkeypatch):
    opened = {}
    raw = ErpTables.raw

    def record(self, name):
        opened[name] = opened.get(name, 0) + 1
        return raw(self, name)

    monkeypatch.setattr(ErpTables, "raw", record)
    read = []
    profile = report.account_profile
    monkeypatch.setattr(report, "account_profile", lambda *a: read.append("profile") or profile(*a))
    monkeypatch.setattr(report, "with_descriptions", lambda *a: read.append("descriptions"))
    rows = exposure.aging_buckets(spark, sf_small)
    assert rows.columns[0] == "CustomerCode" and not read
    assert opened.keys() == {"account_transactions", "general_ledger", "account_master", "account_relations"}


def test_only_wanted_document_columns():
    assert report._document_columns(["CustomerCode", "PaymentDueDate"]) == ["payment_due_date"]
    assert "line_description" in report._document_columns(["Description"])


def test_reference_audit_reads_no_other_document_columns(spark, sf_small, capsys):
    audits.foreign_key_violations(spark, sf_small).explain()
    plan = capsys.readouterr().out
    assert "application_id" in plan and "line_description" not in plan
