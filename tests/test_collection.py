"""Reminders and provisions agree with their reference SQL."""

from __future__ import annotations

import pytest

from openitems.plans import collection
from comparison import assert_same_rows, duck_rows

CASES = [
    (collection.reminder_letters, collection.REMINDER_LETTERS_SQL),
    (collection.bad_debt_provision, collection.BAD_DEBT_PROVISION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    location = request.getfixturevalue(which)
    assert_same_rows(job(spark, location), duck_rows(location, sql))
