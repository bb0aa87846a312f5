"""Payment behaviour: settlement pairs and what they say about each account."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import DEFAULT_REPORT_DATE, as_date, month_start, sum_money
from ..operators.balances import customer_balances as _balances
from ..operators.settlement import ACCOUNT, apply_cash, match_payments as _match
from ..sources.schema import CUSTOMER, TOTAL
from ..sources.tables import ErpTables, load_tables
from .core import narrow_documents
from .report import report_ctes, report_rows
from .sql_common import BALANCES_SQL, CLEAN_TABLES_SQL, with_ctes

# Last month of the collection curves.
CURVE_END = dt.date(2025, 12, 1)


def pairs_of(t: ErpTables) -> DataFrame:
    return _match(narrow_documents(t, "payment_due_date"), t.payments)


def match_payments(spark: SparkSession, location: str) -> DataFrame:
    """Which payment settled which invoice, oldest first per account."""
    return pairs_of(load_tables(spark, location))


def cash_application(spark: SparkSession, location: str) -> DataFrame:
    """Each payment applied to an invoice of exactly its amount, and what is left oldest first.

    A customer who pays an invoice out of turn usually pays exactly its amount, so this comes closer
    to what was meant than settling strictly by age.
    """
    t = load_tables(spark, location)
    return apply_cash(narrow_documents(t, "payment_due_date"), t.payments).select(
        "account_type_code", "account_id", "transaction_id", "payment_id", "applied_amount", "rule")


def _round_days(num: F.Column, den: F.Column) -> F.Column:
    """Weighted mean of whole days, rounded half away from zero; null when the weight is 0."""
    # The quotient of decimals is itself rounded, so whole days and remainder are taken apart first.
    left = num % den
    up = F.when(F.abs(left) * 2 >= F.abs(den), F.signum(num)).otherwise(F.lit(0.0))
    return F.when(den != 0, ((num - left) / den).cast("double") + up).cast("int")


def average_payment_days(spark: SparkSession, location: str) -> DataFrame:
    """Stored average payment days recomputed from settled invoice–payment pairs."""
    pairs = (pairs_of(load_tables(spark, location))
             .where(F.col("transaction_date").isNotNull() & F.col("payment_date").isNotNull()))
    a = F.col("applied_amount")
    days = F.datediff("payment_date", "transaction_date")
    late = F.datediff("payment_date", "payment_due_date")
    has_due = F.col("payment_due_date").isNotNull()
    return pairs.groupBy(*ACCOUNT).agg(
        sum_money(a).alias("matched_amount"),
        _round_days(F.sum(a * days), F.sum(a)).alias("avg_days_debit"),
        _round_days(F.sum(F.when(has_due, a * late)), F.sum(F.when(has_due, a)))
        .alias("avg_days_past_due"))


def payment_term_compliance(spark: SparkSession, location: str) -> DataFrame:
    """Share of each customer's settled amount paid by the due date."""
    pairs = pairs_of(load_tables(spark, location)).where(F.col("account_type_code") == CUSTOMER)
    a = F.col("applied_amount")
    on_time = F.col("payment_date") <= F.col("payment_due_date")
    return (pairs.groupBy("account_id")
            .agg(sum_money(a).alias("matched_amount"),
                 sum_money(F.when(on_time, a)).alias("on_time_amount"))
            .withColumn("on_time_share", F.col("on_time_amount").cast("double")
                        / F.col("matched_amount").cast("double")))


PERCENTILES = (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))


def payment_delay_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Exact nearest-rank delay percentiles per sales channel.

    Delays are whole days, so each channel's distribution is first counted per distinct delay
    (partial aggregation); the cumulative window then runs over distinct delays only, a number
    bounded by the calendar, never by the count of payments.
    """
    t = load_tables(spark, location)
    pairs = pairs_of(t).where(F.col("transaction_date").isNotNull()
                              & F.col("payment_date").isNotNull())
    channels = t.master.select(*ACCOUNT, F.col("sales_channel_code").alias("__channel"))
    delays = (pairs.join(channels, ACCOUNT, "left")
              .select(F.col("__channel").alias("sales_channel_code"),
                      F.datediff("payment_date", "transaction_date").alias("delay")))
    counts = delays.groupBy("sales_channel_code", "delay").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy("sales_channel_code").orderBy("delay")
    cum = (counts.withColumn("__cum", F.sum("__n").over(w))
           .withColumn("pairs", F.sum("__n").over(Window.partitionBy("sales_channel_code"))))
    return cum.groupBy("sales_channel_code").agg(
        F.first("pairs").alias("pairs"),
        *[F.min(F.when(F.col("__cum") >= F.lit(q) * F.col("pairs"), F.col("delay")))
          .cast("int").alias(name) for name, q in PERCENTILES])


def cohort_collection_curves(spark: SparkSession, location: str,
                             end_month: dt.date = CURVE_END) -> DataFrame:
    """Cumulative share of each invoicing month collected by months after invoicing."""
    t = load_tables(spark, location)
    invoices = (narrow_documents(t).where((F.col("current_balance") > 0)
                                  & F.col("transaction_date").isNotNull())
                .select(month_start("transaction_date").alias("cohort"), "current_balance"))
    invoiced = invoices.groupBy("cohort").agg(sum_money("current_balance").alias("invoiced"))
    end = as_date(end_month)
    grid = invoiced.where(F.col("cohort") <= end).withColumn("months_after", F.explode(F.sequence(
        F.lit(0), F.months_between(end, F.col("cohort")).cast("int"))))
    paid = (pairs_of(t).where(F.col("transaction_date").isNotNull()
                              & F.col("payment_date").isNotNull())
            .select(month_start("transaction_date").alias("cohort"),
                    F.greatest(F.lit(0), F.months_between(month_start("payment_date"),
                                                          month_start("transaction_date"))
                               .cast("int")).alias("months_after"),
                    "applied_amount")
            .groupBy("cohort", "months_after").agg(F.sum("applied_amount").alias("__paid")))
    w = (Window.partitionBy("cohort").orderBy("months_after")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    curve = (grid.join(paid, ["cohort", "months_after"], "left")
             .withColumn("collected",
                         F.coalesce(F.sum("__paid").over(w), F.lit(0)).cast(TOTAL)))
    return curve.select("cohort", F.col("months_after").cast("int").alias("months_after"),
                        "invoiced", "collected",
                        (F.col("collected").cast("double") / F.col("invoiced").cast("double"))
                        .alias("share"))


def unapplied_payments(spark: SparkSession, location: str) -> DataFrame:
    """Money received but not absorbed by any invoice, per account."""
    t = load_tables(spark, location)
    received = (t.payments.where(F.col("amount") > 0).groupBy(*ACCOUNT)
                .agg(sum_money("amount").alias("payments_total")))
    applied = pairs_of(t).groupBy(*ACCOUNT).agg(F.sum("applied_amount").alias("__applied"))
    masters = t.master.select(*ACCOUNT).distinct().withColumn("__m", F.lit(True))
    out = (received.join(applied, ACCOUNT, "left").join(masters, ACCOUNT, "left")
           .withColumn("applied_total", F.coalesce(F.col("__applied"), F.lit(0)).cast(TOTAL))
           .withColumn("unapplied", (F.col("payments_total") - F.col("applied_total")).cast(TOTAL)))
    return out.where(F.col("unapplied") > 0).select(
        *ACCOUNT, "payments_total", "applied_total", "unapplied",
        F.col("__m").isNotNull().alias("has_master"))


def _last_customer_payment(t: ErpTables, up_to: dt.date | None = None,
                           positive: bool = False) -> DataFrame:
    pays = t.payments.where((F.col("account_type_code") == CUSTOMER)
                            & F.col("payment_date").isNotNull())
    if positive:
        pays = pays.where(F.col("amount") > 0)
    if up_to is not None:
        pays = pays.where(F.col("payment_date") <= as_date(up_to))
    return pays.groupBy(F.col("account_id").alias("__paid_by")).agg(
        F.max("payment_date").alias("last_payment_date"))


def negative_balances(spark: SparkSession, location: str) -> DataFrame:
    """Customers with a credit balance, what they are owed and when they last paid."""
    t = load_tables(spark, location)
    bal = _balances(t.postings, t.relations).where(F.col("total_balance") < 0)
    masters = (t.master.where(F.col("account_type_code") == CUSTOMER)
               .select(F.col("account_id").alias("__m")).distinct())
    last = _last_customer_payment(t)
    out = (bal.join(masters, F.col("customer_code") == F.col("__m"), "left")
           .join(last, F.col("customer_code") == F.col("__paid_by"), "left"))
    return out.select("customer_code", (-F.col("total_balance")).cast(TOTAL).alias("amount_owed"),
                      F.col("__m").isNotNull().alias("has_master"), "last_payment_date")


def dormant_open_balances(spark: SparkSession, location: str,
                          report_date: dt.date | str = DEFAULT_REPORT_DATE,
                          days: int = 180) -> DataFrame:
    """Customers with open items and no recent payment, for collection follow-up."""
    t = load_tables(spark, location)
    if isinstance(report_date, str):
        report_date = dt.date.fromisoformat(report_date)
    open_by = (report_rows(t, report_date, columns=["CustomerCode", "RemainingInvoiceBalance"])
               .groupBy("CustomerCode")
               .agg(sum_money("RemainingInvoiceBalance").alias("open_amount")))
    last = _last_customer_payment(t, report_date, positive=True)
    out = (open_by.join(last, F.col("CustomerCode") == F.col("__paid_by"), "left")
           .withColumn("days_since_payment",
                       F.datediff(as_date(report_date), F.col("last_payment_date"))))
    return out.where(F.col("last_payment_date").isNull() | (F.col("days_since_payment") > days)) \
        .select("CustomerCode", "open_amount", "last_payment_date", "days_since_payment")


MATCH_SQL = """
inv AS (
  SELECT account_type_code, account_id, transaction_id, transaction_date, payment_due_date,
         current_balance AS a,
         sum(current_balance) OVER (PARTITION BY account_type_code, account_id
           ORDER BY transaction_date NULLS LAST, reference_number NULLS LAST, transaction_id
           ROWS UNBOUNDED PRECEDING) AS e
  FROM docs
  WHERE current_balance > 0 AND account_type_code IS NOT NULL AND account_id IS NOT NULL),
pay AS (
  SELECT account_type_code, account_id, payment_id, payment_date, amount AS a,
         sum(amount) OVER (PARTITION BY account_type_code, account_id
           ORDER BY payment_date NULLS LAST, payment_id ROWS UNBOUNDED PRECEDING) AS e
  FROM pays
  WHERE amount > 0 AND account_type_code IS NOT NULL AND account_id IS NOT NULL),
pairs AS (
  SELECT i.account_type_code, i.account_id, i.transaction_id, p.payment_id,
         CAST(least(i.e, p.e) - greatest(i.e - i.a, p.e - p.a) AS DECIMAL(38,2))
           AS applied_amount,
         i.transaction_date, i.payment_due_date, p.payment_date
  FROM inv i JOIN pay p
    ON p.account_type_code = i.account_type_code AND p.account_id = i.account_id
   AND i.e - i.a < p.e AND p.e - p.a < i.e)"""

_MATCH = with_ctes(CLEAN_TABLES_SQL, MATCH_SQL)

MATCH_PAYMENTS_SQL = _MATCH + "SELECT * FROM pairs"

AVERAGE_PAYMENT_DAYS_SQL = _MATCH + """
SELECT account_type_code, account_id,
       CAST(sum(applied_amount) AS DECIMAL(38,2)) AS matched_amount,
       CAST(round(sum(applied_amount * (payment_date - transaction_date))
                  / sum(applied_amount)) AS INTEGER) AS avg_days_debit,
       CAST(round(sum(CASE WHEN payment_due_date IS NOT NULL
                           THEN applied_amount * (payment_date - payment_due_date) END)
                  / sum(CASE WHEN payment_due_date IS NOT NULL THEN applied_amount END))
            AS INTEGER) AS avg_days_past_due
FROM pairs WHERE transaction_date IS NOT NULL AND payment_date IS NOT NULL
GROUP BY 1, 2"""

PAYMENT_TERM_COMPLIANCE_SQL = _MATCH + """
SELECT account_id, CAST(sum(applied_amount) AS DECIMAL(38,2)) AS matched_amount,
       CAST(coalesce(sum(CASE WHEN payment_date <= payment_due_date THEN applied_amount END), 0)
            AS DECIMAL(38,2)) AS on_time_amount,
       CAST(coalesce(sum(CASE WHEN payment_date <= payment_due_date THEN applied_amount END), 0)
            AS DOUBLE) / CAST(sum(applied_amount) AS DOUBLE) AS on_time_share
FROM pairs WHERE account_type_code = 3 GROUP BY 1"""

PAYMENT_DELAY_PERCENTILES_SQL = _MATCH + """,
d AS (
  SELECT m.sales_channel_code, CAST(p.payment_date - p.transaction_date AS INTEGER) AS delay
  FROM pairs p LEFT JOIN master m
    ON m.account_type_code = p.account_type_code AND m.account_id = p.account_id
  WHERE p.transaction_date IS NOT NULL AND p.payment_date IS NOT NULL)
SELECT sales_channel_code, count(*) AS pairs,
       CAST(quantile_disc(delay, 0.5) AS INTEGER) AS p50,
       CAST(quantile_disc(delay, 0.9) AS INTEGER) AS p90,
       CAST(quantile_disc(delay, 0.99) AS INTEGER) AS p99
FROM d GROUP BY 1"""

COHORT_COLLECTION_CURVES_SQL = _MATCH + f""",
coh AS (
  SELECT date_trunc('month', transaction_date) AS cohort,
         CAST(sum(current_balance) AS DECIMAL(38,2)) AS invoiced
  FROM docs WHERE current_balance > 0 AND transaction_date IS NOT NULL GROUP BY 1),
grid AS (
  SELECT cohort, invoiced, m AS months_after
  FROM coh, range(0, 1000) r(m)
  WHERE m <= datediff('month', cohort, DATE '{CURVE_END.isoformat()}'))
SELECT CAST(g.cohort AS DATE) AS cohort, CAST(g.months_after AS INTEGER) AS months_after,
       g.invoiced,
       CAST(coalesce((SELECT sum(p.applied_amount) FROM pairs p
                      WHERE p.transaction_date IS NOT NULL AND p.payment_date IS NOT NULL
                        AND date_trunc('month', p.transaction_date) = g.cohort
                        AND date_trunc('month', p.payment_date)
                            <= g.cohort + to_months(CAST(g.months_after AS INTEGER))), 0)
            AS DECIMAL(38,2)) AS collected,
       CAST(coalesce((SELECT sum(p.applied_amount) FROM pairs p
                      WHERE p.transaction_date IS NOT NULL AND p.payment_date IS NOT NULL
                        AND date_trunc('month', p.transaction_date) = g.cohort
                        AND date_trunc('month', p.payment_date)
                            <= g.cohort + to_months(CAST(g.months_after AS INTEGER))), 0)
            AS DOUBLE) / CAST(g.invoiced AS DOUBLE) AS share
FROM grid g"""

UNAPPLIED_PAYMENTS_SQL = _MATCH + """,
got AS (SELECT account_type_code, account_id, CAST(sum(amount) AS DECIMAL(38,2)) AS payments_total
        FROM pays WHERE amount > 0 GROUP BY 1, 2),
app AS (SELECT account_type_code, account_id, sum(applied_amount) AS applied FROM pairs
        GROUP BY 1, 2)
SELECT g.account_type_code, g.account_id, g.payments_total,
       CAST(coalesce(a.applied, 0) AS DECIMAL(38,2)) AS applied_total,
       CAST(g.payments_total - coalesce(a.applied, 0) AS DECIMAL(38,2)) AS unapplied,
       EXISTS (SELECT 1 FROM master m WHERE m.account_type_code = g.account_type_code
               AND m.account_id = g.account_id) AS has_master
FROM got g LEFT JOIN app a USING (account_type_code, account_id)
WHERE g.payments_total - coalesce(a.applied, 0) > 0"""

NEGATIVE_BALANCES_SQL = with_ctes(CLEAN_TABLES_SQL, BALANCES_SQL) + """
SELECT b.customer_code, CAST(-b.total_balance AS DECIMAL(38,2)) AS amount_owed,
       EXISTS (SELECT 1 FROM master m WHERE m.account_type_code = 3
               AND m.account_id = b.customer_code) AS has_master,
       (SELECT max(payment_date) FROM pays p WHERE p.account_type_code = 3
          AND p.account_id = b.customer_code) AS last_payment_date
FROM bal b WHERE b.total_balance < 0"""

DORMANT_OPEN_BALANCES_SQL = report_ctes() + f""",
lastpay AS (
  SELECT account_id, max(payment_date) AS last_payment_date FROM pays
  WHERE account_type_code = 3 AND amount > 0 AND payment_date <= DATE '{DEFAULT_REPORT_DATE}'
  GROUP BY 1),
o AS (SELECT CustomerCode, CAST(sum(RemainingInvoiceBalance) AS DECIMAL(38,2)) AS open_amount
      FROM rep GROUP BY 1)
SELECT o.CustomerCode, o.open_amount, l.last_payment_date,
       CAST(DATE '{DEFAULT_REPORT_DATE}' - l.last_payment_date AS INTEGER) AS days_since_payment
FROM o LEFT JOIN lastpay l ON l.account_id = o.CustomerCode
WHERE l.last_payment_date IS NULL
   OR DATE '{DEFAULT_REPORT_DATE}' - l.last_payment_date > 180"""
