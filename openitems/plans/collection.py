"""What follows from open items that are not paid: reminders to customers, and a provision for losses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import DEFAULT_REPORT_DATE, aging_bucket, as_date, days_past_due, sum_money
from ..operators.enrich import account_profile
from ..sources.schema import CUSTOMER, TOTAL
from ..sources.tables import load_tables
from .asof import aging_as_of_sql, open_items_as_of
from .report import open_items, report_ctes

ADDRESSEE = ["CustomerDescription", "Address", "ZipCode", "CityDescription", "CountryDescription",
             "SalespersonFullName"]


def reminder_letters(spark: SparkSession, location: str,
                     report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """One payment reminder per customer with overdue items: who gets it, who signs it, what is overdue.

    Items of linked vendors are listed under the customer, whose own name and address are used; they are
    empty for a customer without master data. ``items`` is sorted by due date.
    """
    t = load_tables(spark, location)
    due = F.col("payment_due_date")
    overdue = (open_items(t, columns=["PaymentDueDate"])
               .where((due < as_date(report_date)) & (F.col("remaining_invoice_balance") > 0)))
    # The sort key comes first in each struct; the letter's own order of fields follows below.
    item = F.struct("payment_due_date", "transaction_id", "reference_number", "transaction_date",
                    days_past_due("payment_due_date", report_date).alias("days_late"),
                    F.col("remaining_invoice_balance").alias("open_amount"))
    letters = overdue.groupBy("customer_code").agg(
        sum_money("remaining_invoice_balance").alias("overdue_amount"),
        F.sort_array(F.collect_list(item)).alias("items"))
    fields = ["transaction_id", "reference_number", "transaction_date", "payment_due_date", "days_late",
              "open_amount"]
    customers = (account_profile(t.master, t.descriptions, t.addresses, t.defaults, t.attributes,
                                 t.assignments, t.labels, columns=ADDRESSEE)
                 .where(F.col("account_type_code") == CUSTOMER)
                 .select(F.col("account_id").alias("customer_code"), *ADDRESSEE))
    return letters.join(customers, "customer_code", "left").select(
        F.col("customer_code").alias("CustomerCode"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ADDRESSEE], "overdue_amount",
        F.transform("items", lambda i: F.struct(*[i[f].alias(f) for f in fields])).alias("items"))


def month_ends_until(last: dt.date, count: int) -> list[dt.date]:
    """``last``, a month's last day, after the ``count`` - 1 month-ends before it."""
    out = [last]
    while len(out) < count:
        out.append(out[-1].replace(day=1) - dt.timedelta(days=1))
    return out[::-1]


PROVISION_DATE = dt.date(2025, 12, 31)


def bad_debt_provision(spark: SparkSession, location: str, month_end: dt.date = PROVISION_DATE) -> DataFrame:
    """Expected loss per customer and aging bucket of the items open at a month-end.

    The rate of a bucket is the share of its open amounts that was still open a year later, over the twelve
    month-ends for which that is known. A bucket that no item was in at that time has no rate (null).
    """
    dates = month_ends_until(month_end, 24)
    left = F.col("remaining_invoice_balance")
    items = (open_items_as_of(load_tables(spark, location), dates).where(left > 0)
             .withColumn("bucket", aging_bucket("days_past_due")))
    # An item meets itself a year later in one group, under the earlier of the two dates.
    is_start = F.col("as_of_date") <= F.lit(dates[11])
    start = F.when(is_start, F.col("as_of_date")).otherwise(F.last_day(F.add_months("as_of_date", -12)))
    followed = (items.groupBy("transaction_id", "branch", "customer_code", start.alias("start"))
                .agg(F.max(F.when(is_start, F.col("bucket"))).alias("bucket"),
                     F.sum(F.when(is_start, left)).alias("at_start"),
                     sum_money(F.when(~is_start, left)).alias("year_later"))
                .where(F.col("bucket").isNotNull()))
    unpaid = F.sum(F.least("at_start", "year_later")).cast("double")
    rates = followed.groupBy("bucket").agg((unpaid / F.sum("at_start").cast("double")).alias("loss_rate"))
    today = (items.where(F.col("as_of_date") == F.lit(month_end)).groupBy("customer_code", "bucket")
             .agg(sum_money(left).alias("open_amount")))
    # One rate per bucket name.
    return today.join(F.broadcast(rates), "bucket", "left").select(
        "customer_code", "bucket", F.col("open_amount").cast(TOTAL).alias("open_amount"), "loss_rate",
        (F.col("open_amount").cast("double") * F.col("loss_rate")).alias("expected_loss"))


REMINDER_LETTERS_SQL = report_ctes() + f""",
overdue AS (
  SELECT CustomerCode, sum(RemainingInvoiceBalance) AS overdue_amount,
         list({{'transaction_id': transaction_id, 'reference_number': ReferenceNumber,
               'transaction_date': TransactionDate, 'payment_due_date': PaymentDueDate,
               'days_late': -DaysOverdue, 'open_amount': RemainingInvoiceBalance}}
              ORDER BY PaymentDueDate, transaction_id) AS items
  FROM rep WHERE DaysOverdue < 0 AND RemainingInvoiceBalance > 0 GROUP BY CustomerCode)
SELECT o.CustomerCode, {', '.join(f"coalesce(p.{c}, '') AS {c}" for c in ADDRESSEE)},
       CAST(o.overdue_amount AS DECIMAL(38,2)) AS overdue_amount, o.items
FROM overdue o LEFT JOIN profile p ON p.account_type_code = 3 AND p.account_id = o.CustomerCode"""

BAD_DEBT_PROVISION_SQL = aging_as_of_sql(month_ends_until(PROVISION_DATE, 24)) + f""",
items AS (
  SELECT *, CASE WHEN days_past_due IS NULL THEN 'no_due_date' WHEN days_past_due <= 0 THEN 'not_due'
                 WHEN days_past_due <= 30 THEN 'days_1_30' WHEN days_past_due <= 60 THEN 'days_31_60'
                 WHEN days_past_due <= 90 THEN 'days_61_90' ELSE 'over_90' END AS bucket
  FROM asof_items WHERE remaining_invoice_balance > 0),
rates AS (
  SELECT h.bucket, CAST(sum(least(h.remaining_invoice_balance, coalesce(l.remaining_invoice_balance, 0)))
                        AS DOUBLE) / CAST(sum(h.remaining_invoice_balance) AS DOUBLE) AS loss_rate
  FROM items h LEFT JOIN items l
    ON l.transaction_id = h.transaction_id AND l.branch = h.branch AND l.customer_code = h.customer_code
   AND l.as_of_date = last_day(h.as_of_date + INTERVAL 12 MONTH)
  WHERE h.as_of_date <= DATE '{PROVISION_DATE}' - INTERVAL 12 MONTH
  GROUP BY h.bucket),
today AS (
  SELECT customer_code, bucket, CAST(sum(remaining_invoice_balance) AS DECIMAL(38,2)) AS open_amount
  FROM items WHERE as_of_date = DATE '{PROVISION_DATE}' GROUP BY 1, 2)
SELECT customer_code, bucket, open_amount, loss_rate, CAST(open_amount AS DOUBLE) * loss_rate AS expected_loss
FROM today LEFT JOIN rates USING (bucket)"""
