"""Worked examples of the settlement rules, on tables built row by row."""

from __future__ import annotations

import pytest

from openitems.plans import core, profiles, report
from erp_builder import D, doc, ledger, master, money, write_location

C = "C1"


def _open(spark, docs, ledgers, masters=None, relations=None, reconciled=False, **more):
    loc = write_location(spark, account_transactions=docs, general_ledger=ledgers,
                         account_master=masters or [master(C)],
                         account_relations=relations or [], **more)
    job = report.aging_report_reconciled if reconciled else report.aging_report
    rows = job(spark, loc).collect()
    return {(r["CustomerCode"], r["ReferenceNumber"]): r["RemainingInvoiceBalance"] for r in rows}


def _three(amounts):
    # Newest first: the first amount has the latest date.
    return [doc(i + 1, C, a, date=D(2025, 6, 30 - i)) for i, a in enumerate(amounts)]


@pytest.mark.parametrize("net,expected", [
    (250, {1: 200, 2: 50}),            # partial
    (500, {1: 200, 2: 300}),           # exact
    (700, {1: 200, 2: 300, 3: 100}),   # excess: the rest of the balance is never shown
    (0, {}), (-10, {}),                # settled
])
def test_single_customer(spark, net, expected):
    got = _open(spark, _three([200, 300, 100]), [ledger(1, C, debit=net)])
    assert got == {(C, f"INV-{k}"): money(v) for k, v in expected.items()}


def test_no_ledger_rows_means_settled(spark):
    assert _open(spark, _three([100]), []) == {}


def test_null_ledger_sides_count_as_zero(spark):
    got = _open(spark, _three([100]), [ledger(1, C, debit=100), ledger(2, C, credit=40)])
    assert got == {(C, "INV-1"): money(60)}


def _tie_rows(spark, total, reconciled):
    loc = write_location(spark, account_transactions=[doc(1, C, 100, ref="B"),
                                                      doc(2, C, 100, ref="B")],
                         general_ledger=[ledger(1, C, debit=total)], account_master=[master(C)])
    job = report.aging_report_reconciled if reconciled else report.aging_report
    return sorted(r["RemainingInvoiceBalance"] for r in job(spark, loc).collect())


def test_ties_share_one_running_sum(spark):
    assert _tie_rows(spark, 150, False) == [money(50), money(50)]
    assert _tie_rows(spark, 80, False) == []


def test_reconciled_orders_ties_by_id(spark):
    assert _tie_rows(spark, 150, True) == [money(50), money(100)]
    assert _tie_rows(spark, 80, True) == [money(80)]


def test_negative_and_zero_amounts(spark):
    got = _open(spark, _three([200, -150, 100]), [ledger(1, C, debit=120)])
    assert got == {(C, "INV-1"): money(120), (C, "INV-3"): money(70)}
    assert _open(spark, _three([200, -150, 100]), [ledger(1, C, debit=120)],
                 reconciled=True) == {(C, "INV-1"): money(120)}
    got = _open(spark, _three([100, None, 0, 100]), [ledger(1, C, debit=150)])
    assert got == {(C, "INV-1"): money(100), (C, "INV-3"): money(0), (C, "INV-4"): money(50)}
    assert _open(spark, _three([100, None, 0, 100]), [ledger(1, C, debit=150)],
                 reconciled=True) == {(C, "INV-1"): money(100), (C, "INV-4"): money(50)}


def test_references_sort_as_text_and_undated_last(spark):
    docs = [doc(1, C, 100, ref="INV-9"), doc(2, C, 100, ref="INV-10")]
    assert _open(spark, docs, [ledger(1, C, debit=150)]) == {
        (C, "INV-9"): money(100), (C, "INV-10"): money(50)}
    docs = [doc(1, C, 100), doc(2, C, 100, date=None)]
    assert _open(spark, docs, [ledger(1, C, debit=150)]) == {
        (C, "INV-1"): money(100), (C, "INV-2"): money(50)}


def test_blank_account_is_never_reported(spark):
    docs = [doc(1, "", 100)]
    assert _open(spark, docs, [ledger(1, "", debit=100)], masters=[master("")]) == {}


def _vendor_case(spark, code, reconciled=False, extra_links=(), extra_ledger=(),
                 extra_master=()):
    docs = [doc(1, C, 300, date=D(2025, 5, 1)),
            doc(2, code, 100, date=D(2025, 6, 1), type_code=1)]
    ledgers = [ledger(1, C, debit=300), ledger(2, code, debit=100, type_code=1), *extra_ledger]
    masters = [master(C), master(code, type_code=1), *extra_master]
    relations = [{"vendor_type_code": 1, "vendor_code": code, "account_id": C}, *extra_links]
    return _open(spark, docs, ledgers, masters, relations, reconciled)


def test_vendor_sharing_the_customer_code(spark):
    got = _vendor_case(spark, C)
    assert got == {(C, "INV-2"): money(100), (C, "INV-1"): money(300)}


def test_vendor_with_other_code_is_dropped_literally(spark):
    assert _vendor_case(spark, "V1") == {(C, "INV-1"): money(300)}
    assert _vendor_case(spark, "V1", reconciled=True) == {
        (C, "INV-2"): money(100), (C, "INV-1"): money(300)}


def test_vendor_code_colliding_with_another_customer(spark):
    extra = dict(extra_ledger=[ledger(9, "C2", debit=40)], extra_master=[master("C2")])
    assert _vendor_case(spark, "C2", **extra) == {(C, "INV-2"): money(40), (C, "INV-1"): money(300)}
    assert _vendor_case(spark, "C2", reconciled=True, **extra) == {
        (C, "INV-2"): money(100), (C, "INV-1"): money(300)}


def test_vendor_fan_out(spark):
    extra = dict(extra_links=[{"vendor_type_code": 1, "vendor_code": C, "account_id": "C3"}],
                 extra_master=[master("C3")])
    got = _vendor_case(spark, C, **extra)
    assert got == {(C, "INV-2"): money(100), (C, "INV-1"): money(300), ("C3", "INV-2"): money(100)}


LABELS = [
    {"label_kind": "process", "code": "S", "lang_code": "TR", "description": "Sale"},
    {"label_kind": "debit_reason", "code": "R1", "lang_code": "TR", "description": "Fee"},
    {"label_kind": "debit_reason", "code": "", "lang_code": "TR", "description": ""},
]


@pytest.mark.parametrize("app,reason,line,expected", [
    ("Invoi", "R1", "x", "Sale - Fee - x"),
    ("Invoi", "", "x", "Sale - x"),
    ("Invoi", "R1", "", "Sale - Fee"),
    ("Invoi", None, "x", "Sale -  - x"),
    ("Bank", "R1", "x", "Fee - x"),
    ("Bank", "", "x", " - x"),
    (None, "R1", "x", " - Fee - x"),
    ("Invoi", "R1", None, None),
    ("Invoi ", "R1", "x", "Sale - Fee - x"),   # trailing spaces on a code are ignored
])
def test_descriptions(spark, app, reason, line, expected):
    loc = write_location(
        spark, account_transactions=[doc(1, C, 10, application_id=7, application_code=app,
                                         debit_reason_code=reason, line_description=line)],
        invoice_headers=[{"invoice_header_id": 7, "process_code": "S"}], code_labels=LABELS)
    (row,) = profiles.document_descriptions(spark, loc).collect()
    assert row["Description"] == expected


def test_due_dates_defaults_and_latest_representative(spark):
    docs = [doc(1, C, 10, due=D(2025, 12, 2)), doc(2, C, 10, due=D(2026, 1, 11), date=D(2025, 6, 2)),
            doc(3, C, 10, date=D(2025, 6, 3))]
    labels = [{"label_kind": "salesperson", "code": "R1", "description": "First"},
              {"label_kind": "salesperson", "code": "R2", "description": "Second"}]
    assigns = [{"account_type_code": 3, "account_id": C, "representative_id": "R1",
                "start_date": D(2024, 1, 1)},
               {"account_type_code": 3, "account_id": C, "representative_id": "R2",
                "start_date": D(2027, 1, 1)}]
    descs = [{"account_type_code": 3, "account_id": C, "lang_code": "EN", "account_name": "X"}]
    loc = write_location(spark, account_transactions=docs, general_ledger=[ledger(1, C, debit=30)],
                         account_master=[master(C)], code_labels=labels,
                         salesperson_assignments=assigns, account_descriptions=descs)
    rows = {r["ReferenceNumber"]: r for r in report.aging_report(spark, loc).collect()}
    assert [rows[f"INV-{i}"]["DaysOverdue"] for i in (1, 2, 3)] == [-30, 10, None]
    r = rows["INV-1"]
    assert (r["AverageDay_Debit"], r["AverageDueDate_Debit"]) == (0, D(1900, 1, 1))
    assert r["CustomerDescription"] == "" and r["Address"] == "" and r["ATAtt01"] is None
    assert (r["SalespersonCode"], r["SalespersonFullName"]) == ("R2", "Second")
