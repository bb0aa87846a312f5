"""Small ERP tables built row by row for tests, written as a data location."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from openitems.sources.schema import SCHEMAS, TABLES

D = dt.date


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def doc(tid, account, amount, date=D(2025, 6, 1), ref=None, type_code=3, due=None, **extra):
    """A document row; amounts fill debit and the aged amount alike."""
    row = {"transaction_id": tid, "account_type_code": type_code, "account_id": account,
           "transaction_date": date, "reference_number": ref if ref is not None else f"INV-{tid}",
           "payment_due_date": due, "amount_debit": money(amount), "amount_credit": money(0),
           "current_balance": money(amount),
           "entered_at": dt.datetime(2025, 12, 1) if date is None
           else dt.datetime.combine(date, dt.time(12))}
    row.update(extra)
    return row


def ledger(lid, account, debit=None, credit=None, type_code=3, posting=D(2025, 1, 1)):
    return {"ledger_id": lid, "account_type_code": type_code, "account_id": account,
            "amount_debit": money(debit), "amount_credit": money(credit), "posting_date": posting,
            "entered_at": dt.datetime(2025, 1, 2)}


def master(account, type_code=3, **extra):
    row = {"account_type_code": type_code, "account_id": account, "payment_term": 30}
    row.update(extra)
    return row


def write_location(spark, **tables) -> str:
    """Write the given tables (lists of dicts) and empty versions of the others."""
    root = tempfile.mkdtemp(prefix="erp-")
    for name in TABLES:
        schema = SCHEMAS[name]
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root
