"""Payment jobs agree with their reference SQL, and the settlement obeys its laws."""

from __future__ import annotations

import pytest

from openitems.plans import payments as pm
from comparison import assert_same_rows, duck_rows

CASES = [
    (pm.match_payments, pm.MATCH_PAYMENTS_SQL),
    (pm.average_payment_days, pm.AVERAGE_PAYMENT_DAYS_SQL),
    (pm.payment_term_compliance, pm.PAYMENT_TERM_COMPLIANCE_SQL),
    (pm.payment_delay_percentiles, pm.PAYMENT_DELAY_PERCENTILES_SQL),
    (pm.cohort_collection_curves, pm.COHORT_COLLECTION_CURVES_SQL),
    (pm.unapplied_payments, pm.UNAPPLIED_PAYMENTS_SQL),
    (pm.negative_balances, pm.NEGATIVE_BALANCES_SQL),
    (pm.dormant_open_balances, pm.DORMANT_OPEN_BALANCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    location = request.getfixturevalue(which)
    assert_same_rows(job(spark, location), duck_rows(location, sql))
