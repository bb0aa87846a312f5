"""The report and its lookups agree with their reference SQL."""

from __future__ import annotations

import pytest

from openitems.plans import profiles, report
from comparison import assert_same_rows, duck_rows

CASES = [
    (profiles.latest_salesperson, profiles.LATEST_SALESPERSON_SQL),
    (profiles.account_profile, profiles.ACCOUNT_PROFILE_SQL),
    (profiles.document_descriptions, profiles.DOCUMENT_DESCRIPTIONS_SQL),
    (report.aging_report, report.AGING_REPORT_SQL),
    (report.aging_report_detail, report.AGING_REPORT_DETAIL_SQL),
    (report.aging_report_reconciled, report.AGING_REPORT_RECONCILED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    location = request.getfixturevalue(which)
    assert_same_rows(job(spark, location), duck_rows(location, sql))
