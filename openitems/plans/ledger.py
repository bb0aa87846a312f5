"""Ledger history and reconciliation jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import month_start, net_amount, sum_money
from ..operators.balances import vendor_links
from ..operators.fifo import Level, running_sum
from ..sources.schema import CUSTOMER, TOTAL, VENDOR
from ..sources.tables import load_tables
from .core import narrow_documents
from .sql_common import BALANCES_SQL, CLEAN_TABLES_SQL, with_ctes

# Months covered by the monthly series.
FIRST_MONTH = dt.date(2022, 1, 1)
LAST_MONTH = dt.date(2025, 12, 1)


def subledger_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Accounts whose documents net of payments disagree with their own ledger postings.

    The three sides are stacked and summed in one aggregation (one shuffle, partial aggregation),
    instead of three aggregations joined together.
    """
    t = load_tables(spark, location)
    key = ["account_type_code", "account_id"]
    zero = F.lit(0).cast(TOTAL)
    docs = narrow_documents(t).select(*key, F.col("current_balance").cast(TOTAL).alias("d"),
                              zero.alias("p"), zero.alias("l"))
    pays = t.payments.select(*key, zero.alias("d"), F.col("amount").cast(TOTAL).alias("p"),
                             zero.alias("l"))
    ledger = t.postings.select(*key, zero.alias("d"), zero.alias("p"),
                             net_amount("amount_debit", "amount_credit").alias("l"))
    sides = docs.unionByName(pays).unionByName(ledger).dropna(subset=key)
    per = sides.groupBy(*key).agg(sum_money("d").alias("documents_net"),
                                  sum_money("p").alias("payments_total"),
                                  sum_money("l").alias("ledger_net"))
    diff = (F.col("ledger_net") - (F.col("documents_net") - F.col("payments_total"))).cast(TOTAL)
    return per.withColumn("difference", diff).where(F.col("difference") != 0)


def vendor_netting(spark: SparkSession, location: str) -> DataFrame:
    """For customers linked to vendors: own receivable, linked vendors' part and their sum."""
    t = load_tables(spark, location)
    links = vendor_links(t.relations).select("vendor_code", "customer_code").distinct()
    own = (t.postings.where(F.col("account_type_code") == CUSTOMER)
           .groupBy(F.col("account_id").alias("customer_code"))
           .agg(sum_money("amount_debit").alias("__od"), sum_money("amount_credit").alias("__oc")))
    vendor_net = (t.postings.where(F.col("account_type_code") == VENDOR)
                  .groupBy(F.col("account_id").alias("vendor_code"))
                  .agg(sum_money("amount_debit").alias("__vd"),
                       sum_money("amount_credit").alias("__vc")))
    linked = (links.join(vendor_net, "vendor_code", "left").groupBy("customer_code")
              .agg(F.countDistinct("vendor_code").cast("int").alias("linked_vendors"),
                   F.coalesce(F.sum(F.col("__vd") - F.col("__vc")), F.lit(0)).cast(TOTAL)
                   .alias("linked_vendor_balance")))
    out = linked.join(own, "customer_code", "left").withColumn(
        "own_balance", F.coalesce(F.col("__od") - F.col("__oc"), F.lit(0)).cast(TOTAL))
    return out.select("customer_code", "linked_vendors", "own_balance", "linked_vendor_balance",
                      (F.col("own_balance") + F.col("linked_vendor_balance")).cast(TOTAL)
                      .alias("net_balance"))


def customer_statement(spark: SparkSession, location: str) -> DataFrame:
    """Each customer ledger posting with the account's running balance after it."""
    t = load_tables(spark, location)
    rows = (t.postings.where((F.col("account_type_code") == CUSTOMER)
                           & F.col("posting_date").isNotNull())
            .select("ledger_id", "account_id", "posting_date", "amount_debit", "amount_credit",
                    net_amount("amount_debit", "amount_credit").alias("__net")))
    ran = running_sum(rows, ["account_id"], [Level("posting_date"), Level("ledger_id")], "__net")
    return ran.select("ledger_id", "account_id", "posting_date", "amount_debit", "amount_credit",
                      "running_balance")


def monthly_ledger_balances(spark: SparkSession, location: str,
                            through: dt.date = LAST_MONTH) -> DataFrame:
    """Month-end balance history per customer account, one row per month from its first posting.

    Postings are summed per account and month first; the month grid and the cumulative window
    then work on one row per account-month, a size set by the calendar.
    """
    t = load_tables(spark, location)
    rows = t.postings.where((F.col("account_type_code") == CUSTOMER)
                          & F.col("posting_date").isNotNull())
    monthly = rows.groupBy("account_id", month_start("posting_date").alias("month")).agg(
        sum_money("amount_debit").alias("month_debit"),
        sum_money("amount_credit").alias("month_credit"))
    span = monthly.groupBy("account_id").agg(F.min("month").alias("__first"),
                                             F.max("month").alias("__last"))
    grid = span.select("account_id", F.explode(F.sequence(
        F.col("__first"), F.greatest(F.col("__last"), F.lit(through)),
        F.expr("INTERVAL 1 MONTH"))).alias("month"))
    w = (Window.partitionBy("account_id").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    full = (grid.join(monthly, ["account_id", "month"], "left")
            .withColumn("month_debit", F.coalesce("month_debit", F.lit(0)).cast(TOTAL))
            .withColumn("month_credit", F.coalesce("month_credit", F.lit(0)).cast(TOTAL)))
    return full.withColumn(
        "closing_balance",
        F.sum(F.col("month_debit") - F.col("month_credit")).over(w).cast(TOTAL)).select(
        "account_id", "month", "month_debit", "month_credit", "closing_balance")


def dso_by_month(spark: SparkSession, location: str, first: dt.date = FIRST_MONTH,
                 last: dt.date = LAST_MONTH) -> DataFrame:
    """Days sales outstanding per month: month-end customer receivables over the month's sales."""
    t = load_tables(spark, location)
    months = spark.range(1).select(F.explode(F.sequence(
        F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    # Postings before the first month count toward its receivables.
    posted = (t.postings.where((F.col("account_type_code") == CUSTOMER)
                             & F.col("posting_date").isNotNull())
              .groupBy(F.greatest(month_start("posting_date"), F.lit(first)).alias("month"))
              .agg(F.sum(net_amount("amount_debit", "amount_credit")).alias("__net")))
    sales = (narrow_documents(t, "application_code").where((F.col("account_type_code") == CUSTOMER)
                               & (F.rtrim("application_code") == "Invoi")
                               & (F.col("current_balance") > 0)
                               & F.col("transaction_date").isNotNull())
             .groupBy(month_start("transaction_date").alias("month"))
             .agg(F.sum("current_balance").alias("__sales")))
    w = (Window.partitionBy(F.lit(0)).orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    series = (months.join(posted, "month", "left").join(sales, "month", "left")
              .withColumn("receivables",
                          F.coalesce(F.sum("__net").over(w), F.lit(0)).cast(TOTAL))
              .withColumn("sales", F.coalesce(F.col("__sales"), F.lit(0)).cast(TOTAL)))
    days = F.dayofmonth(F.last_day("month"))
    return series.select("month", "receivables", "sales",
                         F.when(F.col("sales") != 0, F.col("receivables").cast("double")
                                / F.col("sales").cast("double") * days).alias("dso"))


SUBLEDGER_RECONCILIATION_SQL = with_ctes(CLEAN_TABLES_SQL) + """,
sides AS (
  SELECT account_type_code, account_id, current_balance AS d, 0 AS p, 0 AS l FROM docs
  UNION ALL SELECT account_type_code, account_id, 0, amount, 0 FROM pays
  UNION ALL SELECT account_type_code, account_id, 0, 0,
                   coalesce(amount_debit, 0) - coalesce(amount_credit, 0) FROM ledger),
per AS (
  SELECT account_type_code, account_id,
         CAST(coalesce(sum(d), 0) AS DECIMAL(38,2)) AS documents_net,
         CAST(coalesce(sum(p), 0) AS DECIMAL(38,2)) AS payments_total,
         CAST(coalesce(sum(l), 0) AS DECIMAL(38,2)) AS ledger_net
  FROM sides WHERE account_type_code IS NOT NULL AND account_id IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(ledger_net - (documents_net - payments_total) AS DECIMAL(38,2)) AS difference
FROM per WHERE ledger_net - (documents_net - payments_total) <> 0"""

VENDOR_NETTING_SQL = with_ctes(CLEAN_TABLES_SQL) + """,
links AS (SELECT DISTINCT vendor_code, account_id AS customer_code FROM rel
          WHERE vendor_type_code = 1),
vnet AS (SELECT account_id AS vendor_code,
                coalesce(sum(amount_debit), 0) - coalesce(sum(amount_credit), 0) AS net
         FROM ledger WHERE account_type_code = 1 GROUP BY 1),
onet AS (SELECT account_id AS customer_code,
                coalesce(sum(amount_debit), 0) - coalesce(sum(amount_credit), 0) AS net
         FROM ledger WHERE account_type_code = 3 GROUP BY 1),
lk AS (SELECT l.customer_code, CAST(count(DISTINCT l.vendor_code) AS INTEGER) AS linked_vendors,
              CAST(coalesce(sum(v.net), 0) AS DECIMAL(38,2)) AS linked_vendor_balance
       FROM links l LEFT JOIN vnet v USING (vendor_code) GROUP BY 1)
SELECT lk.customer_code, lk.linked_vendors,
       CAST(coalesce(o.net, 0) AS DECIMAL(38,2)) AS own_balance, lk.linked_vendor_balance,
       CAST(coalesce(o.net, 0) + lk.linked_vendor_balance AS DECIMAL(38,2)) AS net_balance
FROM lk LEFT JOIN onet o USING (customer_code)"""

CUSTOMER_STATEMENT_SQL = with_ctes(CLEAN_TABLES_SQL) + """
SELECT ledger_id, account_id, posting_date, amount_debit, amount_credit,
       CAST(sum(coalesce(amount_debit, 0) - coalesce(amount_credit, 0)) OVER (
         PARTITION BY account_id ORDER BY posting_date, ledger_id ROWS UNBOUNDED PRECEDING)
         AS DECIMAL(38,2)) AS running_balance
FROM ledger WHERE account_type_code = 3 AND posting_date IS NOT NULL"""

MONTHLY_LEDGER_BALANCES_SQL = with_ctes(CLEAN_TABLES_SQL) + f""",
m AS (
  SELECT account_id, date_trunc('month', posting_date) AS month,
         CAST(coalesce(sum(amount_debit), 0) AS DECIMAL(38,2)) AS d,
         CAST(coalesce(sum(amount_credit), 0) AS DECIMAL(38,2)) AS c
  FROM ledger WHERE account_type_code = 3 AND posting_date IS NOT NULL GROUP BY 1, 2),
span AS (SELECT account_id, min(month) AS f, max(month) AS l FROM m GROUP BY 1),
grid AS (
  SELECT s.account_id, CAST(g.month AS DATE) AS month
  FROM span s, LATERAL (SELECT unnest(generate_series(s.f,
                          greatest(s.l, DATE '{LAST_MONTH.isoformat()}'), INTERVAL 1 MONTH))
                        AS month) g)
SELECT g.account_id, g.month,
       CAST(coalesce(m.d, 0) AS DECIMAL(38,2)) AS month_debit,
       CAST(coalesce(m.c, 0) AS DECIMAL(38,2)) AS month_credit,
       CAST(sum(coalesce(m.d, 0) - coalesce(m.c, 0)) OVER (
         PARTITION BY g.account_id ORDER BY g.month ROWS UNBOUNDED PRECEDING)
         AS DECIMAL(38,2)) AS closing_balance
FROM grid g LEFT JOIN m ON m.account_id = g.account_id AND m.month = g.month"""

DSO_BY_MONTH_SQL = with_ctes(CLEAN_TABLES_SQL) + f""",
months AS (
  SELECT CAST(unnest(generate_series(DATE '{FIRST_MONTH.isoformat()}',
                                     DATE '{LAST_MONTH.isoformat()}', INTERVAL 1 MONTH))
              AS DATE) AS month),
r AS (
  SELECT mo.month,
         CAST(coalesce((SELECT sum(coalesce(amount_debit, 0) - coalesce(amount_credit, 0))
                        FROM ledger WHERE account_type_code = 3 AND posting_date IS NOT NULL
                          AND posting_date <= last_day(mo.month)), 0) AS DECIMAL(38,2))
           AS receivables,
         CAST(coalesce((SELECT sum(current_balance) FROM docs
                        WHERE account_type_code = 3 AND application_code = 'Invoi'
                          AND current_balance > 0
                          AND date_trunc('month', transaction_date) = mo.month), 0)
              AS DECIMAL(38,2)) AS sales
  FROM months mo)
SELECT month, receivables, sales,
       CASE WHEN sales <> 0 THEN CAST(receivables AS DOUBLE) / CAST(sales AS DOUBLE)
                                 * day(last_day(month)) END AS dso
FROM r"""
