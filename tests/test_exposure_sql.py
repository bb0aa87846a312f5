"""Report analytics agree with their reference SQL."""

from __future__ import annotations

import pytest

from openitems.plans import exposure as ex
from comparison import assert_same_rows, duck_rows

CASES = [
    (ex.aging_buckets, ex.AGING_BUCKETS_SQL),
    (ex.aging_buckets_by_salesperson, ex.AGING_BUCKETS_BY_SALESPERSON_SQL),
    (ex.aging_buckets_by_city, ex.AGING_BUCKETS_BY_CITY_SQL),
    (ex.credit_exposure_by_customer, ex.CREDIT_EXPOSURE_BY_CUSTOMER_SQL),
    (ex.credit_exposure_by_salesperson, ex.CREDIT_EXPOSURE_BY_SALESPERSON_SQL),
    (ex.concentration_risk, ex.CONCENTRATION_RISK_SQL),
    (ex.top_overdue_customers, ex.TOP_OVERDUE_CUSTOMERS_SQL),
    (ex.top_open_documents, ex.TOP_OPEN_DOCUMENTS_SQL),
    (ex.overdue_by_customer_type, ex.OVERDUE_BY_CUSTOMER_TYPE_SQL),
    (ex.open_amount_by_company_office, ex.OPEN_AMOUNT_BY_COMPANY_OFFICE_SQL),
    (ex.open_amount_by_source, ex.OPEN_AMOUNT_BY_SOURCE_SQL),
    (ex.open_items_by_owner, ex.OPEN_ITEMS_BY_OWNER_SQL),
    (ex.collection_forecast, ex.COLLECTION_FORECAST_SQL),
    (ex.approx_distinct_debtors, ex.APPROX_DISTINCT_DEBTORS_SQL),
    (ex.ledger_reconciliation, ex.LEDGER_RECONCILIATION_SQL),
    (ex.boundary_ties, ex.BOUNDARY_TIES_SQL),
    (ex.vendor_balance_mismatches, ex.VENDOR_BALANCE_MISMATCHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    location = request.getfixturevalue(which)
    assert_same_rows(job(spark, location), duck_rows(location, sql))


def test_quantiles_within_rank_tolerance(spark, sf_small):
    """Each reported value's rank lies within 1 % of n from ceil(q * n)."""
    import math

    from openitems.plans.report import report_rows
    from openitems.sources.tables import load_tables
    from openitems.functions.columns import DEFAULT_REPORT_DATE

    rows = report_rows(load_tables(spark, sf_small), DEFAULT_REPORT_DATE).collect()
    values = sorted((DEFAULT_REPORT_DATE - r["PaymentDueDate"]).days for r in rows
                    if r["PaymentDueDate"] is not None)
    n = len(values)
    got = {r["quantile"]: r["days_past_due"] for r in ex.approx_overdue_quantiles(spark, sf_small).collect()}
    for q in ex.QUANTILES:
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == got[q]]
        assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1
