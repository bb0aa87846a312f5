"""Closing a year changes no balance, and a closing that fails changes nothing."""

from __future__ import annotations

import pytest

from openitems.operators import balances
from openitems.plans import closing
from openitems.sources.published import read_published
from openitems.sources.tables import load_tables
from comparison import assert_same_rows, duck_rows


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_reference_sql(spark, request, which):
    location = request.getfixturevalue(which)
    assert_same_rows(closing.year_end_carry_forward(spark, location),
                     duck_rows(location, closing.YEAR_END_CARRY_FORWARD_SQL))


def test_a_changed_balance_keeps_the_earlier_ledger(spark, sf_small, tmp_path, monkeypatch):
    t, folder = load_tables(spark, sf_small), str(tmp_path)
    closing.carry_forward(t, folder, "2023-12-31")
    before = read_published(spark, folder, closing.LEDGER).count()
    monkeypatch.setattr(closing, "sum_money", lambda c: balances.sum_money(c) + int(c == "amount_debit"))
    with pytest.raises(closing.BalanceChanged, match="debit off by -1"):
        closing.carry_forward(t, folder)
    assert read_published(spark, folder, closing.LEDGER).count() == before
