"""What streaming stores keep between batches, on documents made up for each test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from erp_builder import D, doc, ledger, master, write_location
from openitems.session import shared_dir
from openitems.sources.tables import load_tables
from openitems.streaming import store as stores
from openitems.streaming.open_items import OpenItemsStore
from openitems.streaming.watermark import LateDocumentStore


def test_documents_of_one_moment_may_arrive_in_two_batches(spark):
    at = lambda day: dt.datetime(2025, 6, day, 9)
    docs = [doc(1, "C1", 10, date=D(2025, 3, 1), entered_at=at(1)),
            doc(2, "C1", 20, date=D(2025, 6, 1), entered_at=at(2)),
            # Entered together with the document of June, so not late.
            doc(3, "C1", 30, date=D(2025, 3, 1), entered_at=at(2)),
            doc(4, "C1", 40, date=D(2025, 3, 1), entered_at=at(3)),
            doc(5, "C1", 50, date=D(2025, 6, 3), entered_at=at(3))]
    rows = load_tables(spark, write_location(spark, account_transactions=docs)).raw("account_transactions")
    store = LateDocumentStore(spark, f"{shared_dir(spark)}/late-ties")
    totals = lambda **which: sorted((r["day"], r["documents"], r["amount"])
                                    for r in store.daily_totals(**which).collect())

    store.apply(rows.where("transaction_id <= 2"), 0)
    assert totals(final_only=True) == []
    store.apply(rows.where("transaction_id = 3"), 1)
    assert totals(final_only=True) == []
    for _ in range(2):  # The second time as after a stop.
        store.apply(rows.where("transaction_id >= 3"), 2)
        assert totals(final_only=True) == [(D(2025, 3, 1), 2, 40)]
    assert totals() == [(D(2025, 3, 1), 2, 40), (D(2025, 6, 1), 1, 20), (D(2025, 6, 3), 1, 50)]
    assert [tuple(r) for r in store.late_documents().select("transaction_id", "watermark_date").collect()] == [
        (4, D(2025, 5, 2))]


def test_a_stopped_merge_leaves_the_earlier_table(spark, monkeypatch):
    t = load_tables(spark, write_location(
        spark, account_transactions=[doc(1, "C1", 10), doc(2, "C2", 20), doc(3, "C1", 5, date=D(2025, 7, 1))],
        general_ledger=[ledger(1, "C1", debit=15), ledger(2, "C2", debit=20)],
        account_master=[master("C1"), master("C2")]))
    docs, entries = t.raw("account_transactions"), t.raw("general_ledger")
    # One bucket, so that a merge for C1 also has to carry the rows of C2 along.
    store = OpenItemsStore(spark, f"{shared_dir(spark)}/stopped", t.master, t.relations, buckets=1)
    table = lambda: sorted((r["transaction_id"], int(r["RemainingInvoiceBalance"])) for r in store.table().collect())
    store.apply(docs.where(F.col("transaction_id") < 3), entries, 0)
    assert table() == [(1, 10), (2, 20)]

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(stores, "publish", stop)
        with pytest.raises(InterruptedError):
            store.apply(docs, entries, 1)
    assert table() == [(1, 10), (2, 20)]
    store.apply(docs, entries, 1)
    assert table() == [(1, 10), (2, 20), (3, 5)]
