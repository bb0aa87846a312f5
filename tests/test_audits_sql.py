"""Audits agree with their reference SQL."""

from __future__ import annotations

import pytest

from openitems.plans import audits as au
from comparison import assert_same_rows, duck_rows

CASES = [
    (au.primary_key_violations, au.PRIMARY_KEY_VIOLATIONS_SQL),
    (au.foreign_key_violations, au.FOREIGN_KEY_VIOLATIONS_SQL),
    (au.column_violations, au.COLUMN_VIOLATIONS_SQL),
    (au.orphan_documents, au.ORPHAN_DOCUMENTS_SQL),
    (au.duplicate_documents, au.DUPLICATE_DOCUMENTS_SQL),
    (au.amount_mismatch_documents, au.AMOUNT_MISMATCH_DOCUMENTS_SQL),
    (au.late_entries, au.LATE_ENTRIES_SQL),
    (au.code_whitespace_audit, au.CODE_WHITESPACE_AUDIT_SQL),
    (au.missing_master_data, au.MISSING_MASTER_DATA_SQL),
    (au.dangling_vendor_links, au.DANGLING_VENDOR_LINKS_SQL),
    (au.assignment_ties, au.ASSIGNMENT_TIES_SQL),
    (au.invoice_header_mismatches, au.INVOICE_HEADER_MISMATCHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    location = request.getfixturevalue(which)
    expected = duck_rows(location, sql)
    assert_same_rows(job(spark, location), expected)
