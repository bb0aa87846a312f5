"""Ledger jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from openitems.plans import ledger as lg
from comparison import assert_same_rows, duck_rows

CASES = [
    (lg.subledger_reconciliation, lg.SUBLEDGER_RECONCILIATION_SQL),
    (lg.vendor_netting, lg.VENDOR_NETTING_SQL),
    (lg.customer_statement, lg.CUSTOMER_STATEMENT_SQL),
    (lg.monthly_ledger_balances, lg.MONTHLY_LEDGER_BALANCES_SQL),
    (lg.dso_by_month, lg.DSO_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    location = request.getfixturevalue(which)
    assert_same_rows(job(spark, location), duck_rows(location, sql))


def test_vendor_netting_adds_up_to_customer_balance(spark, sf_small):
    from openitems.plans import core

    net = {r["customer_code"]: r["net_balance"] for r in lg.vendor_netting(spark, sf_small).collect()}
    bal = {r["customer_code"]: r["total_balance"]
           for r in core.customer_balances(spark, sf_small).collect()}
    for code, value in net.items():
        assert value == bal.get(code, 0)
