"""Point-in-time jobs agree with their reference SQL."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from openitems.plans import collection
from erp_builder import  ledger, master


@pytest.mark.parametrize("job", [
                                 collection.bad_debt_provision])
def test_copies_for_each_date_are_not_broadcast(spark, sf_small, monkeypatch, job):
    """They outgrow the driver's memory long before the files behind them look large."""
    plans = io.StringIO()
    frame = type(spark.range(0))
    checkpoint = frame.checkpoint

    def explained(df):
        with contextlib.redirect_stdout(plans):
            df.explain()
        return df

    monkeypatch.setattr(frame, "checkpoint", lambda df, *args: checkpoint(explained(df), *args))
    explained(job(spark, sf_small))
    joins = [line for line in plans.getvalue().splitlines() if "Join" in line and "as_of_date" in line]
    # Totals carried from range to range are few, one per range.
    assert joins and not [line for line in joins if "Broadcast" in line and "__range" not in line]
