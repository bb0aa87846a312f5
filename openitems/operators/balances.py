"""Ledger balances per customer, consolidating the ledgers of linked vendors."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import sum_money
from ..sources.schema import CUSTOMER, TOTAL, VENDOR


def vendor_links(relations: DataFrame, vendor_type: int | None = VENDOR) -> DataFrame:
    """Distinct vendor → customer links as (vendor_type_code, vendor_code, customer_code)."""
    links = relations.select("vendor_type_code", "vendor_code",
                             F.col("account_id").alias("customer_code"))
    if vendor_type is not None:
        links = links.where(F.col("vendor_type_code") == vendor_type)
    return links.distinct()


def linked_customers(relations: DataFrame) -> DataFrame:
    """Per vendor code, the array of customers it is linked to (type-1 links)."""
    return (vendor_links(relations)
            .groupBy(F.col("vendor_code").alias("__vendor"))
            .agg(F.array_sort(F.collect_set("customer_code")).alias("__customers")))


def ledger_rows(ledger: DataFrame, relations: DataFrame,
                extra: Sequence[str] = ()) -> DataFrame:
    """Ledger rows keyed by the customer they count for.

    A customer's own rows count under its code; a vendor's rows count once for every customer the
    vendor is linked to, and never under the vendor's own code. Rows of other account types are
    ignored. One pass over the ledger: each row meets its vendor's customer list (a table with one
    row per vendor) and is exploded to the customers it counts for.
    """
    cols = ["amount_debit", "amount_credit", *extra]
    vendor = F.col("account_type_code") == VENDOR
    rows = (ledger.where(F.col("account_type_code").isin(CUSTOMER, VENDOR))
            .join(linked_customers(relations),
                  vendor & (F.col("account_id") == F.col("__vendor")), "left"))
    targets = F.when(vendor, F.col("__customers")).otherwise(F.array(F.col("account_id")))
    return rows.select(F.explode(targets).alias("customer_code"), *cols)


def balance_totals(rows: DataFrame, key: Sequence[str] = ("customer_code",)) -> DataFrame:
    """Debit and credit sums (nulls skipped, 0 when none) and their difference per key."""
    return (rows.groupBy(*key)
            .agg(sum_money("amount_debit").alias("amount_debit"),
                 sum_money("amount_credit").alias("amount_credit"))
            .withColumn("total_balance",
                        (F.col("amount_debit") - F.col("amount_credit")).cast(TOTAL)))


def customer_balances(ledger: DataFrame, relations: DataFrame) -> DataFrame:
    """Net ledger balance per customer code over all dates, linked vendors included."""
    return balance_totals(ledger_rows(ledger, relations))


def balances_as_of(ledger: DataFrame, relations: DataFrame,
                   dates: Sequence[dt.date]) -> DataFrame:
    """Customer balances at each report date, counting ledger rows posted on or before it.

    Rows are first summed per customer and the first report date that counts them (partial aggregation
    keeps a hot customer cheap). A customer's sums, at most one per date, are then added up in order, and
    each balance holds until the date of the next: no posting is copied for the dates it counts for.
    """
    rows = ledger_rows(ledger, relations, extra=("posting_date",))
    changes = (rows.withColumn("__from", first_date_on_or_after("posting_date", dates))
               .where(F.col("__from").isNotNull()).groupBy("customer_code", "__from")
               .agg(F.sum("amount_debit").alias("amount_debit"), F.sum("amount_credit").alias("amount_credit")))
    history = Window.partitionBy("customer_code").orderBy("__from")
    so_far = [F.coalesce(F.sum(c).over(history), F.lit(0)).cast(TOTAL).alias(c)
              for c in ("amount_debit", "amount_credit")]
    until = F.col("__until")
    return (changes.select("customer_code", *so_far, "__from", F.lead("__from").over(history).alias("__until"))
            .select(F.explode(F.filter(dates_on_or_after("__from", dates), lambda d: until.isNull() | (d < until)))
                    .alias("as_of_date"), "customer_code", "amount_debit", "amount_credit",
                    (F.col("amount_debit") - F.col("amount_credit")).cast(TOTAL).alias("total_balance")))


def dates_on_or_after(c: str | Column, dates: Sequence[dt.date]) -> Column:
    """The report dates that are on or after a row's date, as an array to explode."""
    arr = F.array(*[F.lit(d) for d in sorted(set(dates))])
    col = F.col(c) if isinstance(c, str) else c
    return F.filter(arr, lambda d: d >= col)


def first_date_on_or_after(c: str | Column, dates: Sequence[dt.date]) -> Column:
    """The first of the report dates that is not before a row's date; null if none is."""
    return F.get(dates_on_or_after(c, dates), F.lit(0))
