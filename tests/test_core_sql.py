"""The balance, consolidation and FIFO jobs agree with their reference SQL on real tables."""

from __future__ import annotations

import pytest

from openitems.plans import core
from comparison import assert_same_rows, duck_rows

CASES = [
    (core.customer_balances, core.CUSTOMER_BALANCES_SQL),
    (core.consolidated_documents, core.CONSOLIDATED_DOCUMENTS_SQL),
    (core.open_invoices, core.OPEN_INVOICES_SQL),
    (core.closure_status, core.CLOSURE_STATUS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    location = request.getfixturevalue(which)
    assert_same_rows(job(spark, location), duck_rows(location, sql))
