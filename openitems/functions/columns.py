"""Scalar column expressions shared by the jobs.

All of them are native Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..sources.schema import TOTAL

# Report date the ERP report uses when none is given.
DEFAULT_REPORT_DATE = dt.date(2026, 1, 1)
# What an empty value becomes when the ERP coerces '' to a date.
EMPTY_DATE = dt.date(1900, 1, 1)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_if_null(c: str | Column) -> Column:
    """A missing text value shown as the empty string."""
    return F.coalesce(col(c), F.lit(""))


def is_blank(c: str | Column) -> Column:
    """True when the text is empty after removing trailing spaces (null stays null)."""
    return F.rtrim(col(c)) == F.lit("")


def money_total(c: str | Column) -> Column:
    """Cast a money expression to the report's total type."""
    return col(c).cast(TOTAL)


def sum_money(c: str | Column) -> Column:
    """Sum of money skipping nulls, 0 when nothing is summed, as the total type."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast(TOTAL)


def net_amount(debit: str | Column, credit: str | Column) -> Column:
    """Debit minus credit with a missing side counting as 0."""
    return (F.coalesce(col(debit), F.lit(0)) - F.coalesce(col(credit), F.lit(0))).cast(TOTAL)


def as_date(value: dt.date | str | Column) -> Column:
    """A date literal from a ``datetime.date`` or an ISO string; columns pass through."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def days_overdue(due: str | Column, report_date: dt.date | str) -> Column:
    """Due date minus report date in days, as the ERP report states it (negative when late)."""
    return F.datediff(col(due), as_date(report_date))


def days_past_due(due: str | Column, report_date: dt.date | str) -> Column:
    """Report date minus due date in days (positive when late)."""
    return F.datediff(as_date(report_date), col(due))


def remaining_amount(amount: str | Column, running: str | Column, total: str | Column) -> Column:
    """Open part of a document when the balance is spread newest first.

    The whole amount when the running sum is still within the balance, otherwise what is left of
    the balance after the newer documents.
    """
    a, r, t = col(amount), col(running), col(total)
    return F.when(r <= t, a).otherwise(t - (r - a)).cast(TOTAL)


def is_open(amount: str | Column, running: str | Column, total: str | Column) -> Column:
    """A document is open while the newer documents have not used up the balance."""
    return (col(running) - col(amount)) < col(total)


BUCKETS = ("not_due", "days_1_30", "days_31_60", "days_61_90", "over_90", "no_due_date")


def aging_bucket(past_due: str | Column) -> Column:
    """Name of the aging bucket for a number of days past due."""
    p = col(past_due)
    return (F.when(p.isNull(), F.lit("no_due_date"))
            .when(p <= 0, F.lit("not_due"))
            .when(p <= 30, F.lit("days_1_30"))
            .when(p <= 60, F.lit("days_31_60"))
            .when(p <= 90, F.lit("days_61_90"))
            .otherwise(F.lit("over_90")))


def bucket_sums(past_due: str | Column, amount: str | Column) -> list[Column]:
    """Conditional sums of an amount into the six aging buckets, plus ``total_open``."""
    bucket = aging_bucket(past_due)
    sums = [sum_money(F.when(bucket == F.lit(b), col(amount))).alias(b) for b in BUCKETS]
    return sums + [sum_money(amount).alias("total_open")]


def key_text(*parts: str | Column) -> Column:
    """Key parts as text with trailing spaces removed, joined by '|', a null part written NULL."""
    return F.concat_ws("|", *[F.coalesce(F.rtrim(col(p).cast("string")), F.lit("NULL"))
                              for p in parts])


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")


def weighted_mean(value: str | Column, weight: str | Column) -> Column:
    """Weight-averaged value as a double; null when the weights sum to 0."""
    num = F.sum(col(value).cast("double") * col(weight).cast("double"))
    den = F.sum(col(weight).cast("double"))
    return F.when(den != 0, num / den)
