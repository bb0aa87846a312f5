"""Receivables analytics over the report's open items at a report date.

Every job here starts from the report rows and aggregates them; all aggregations are ``groupBy``
with partial aggregation, so a customer or representative holding a third of all open items still
costs one pre-aggregated row per map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import (BUCKETS, DEFAULT_REPORT_DATE, as_date, bucket_sums,
                                 days_past_due, sum_money)
from ..operators.documents import LITERAL, RECONCILED
from ..operators.fifo import report_order, running_sum
from ..operators.ranking import global_rank, top_k
from ..sources.schema import TOTAL
from ..sources.tables import load_tables
from .core import balances_of, consolidated_of, narrow_documents
from .report import report_ctes, report_rows

_BUCKET_COLUMNS = [*BUCKETS, "total_open"]


# What every exposure figure is made of.
_ITEM = ("CustomerCode", "PaymentDueDate", "RemainingInvoiceBalance")


def _rows(spark: SparkSession, location: str, report_date, *columns: str) -> DataFrame:
    """Report rows with the columns of an open item and the given ones; no other is looked up."""
    return report_rows(load_tables(spark, location), report_date, columns=[*_ITEM, *columns])


def _past_due(report_date) -> F.Column:
    return days_past_due("PaymentDueDate", report_date)


def bucket_report(rows: DataFrame, by: list[str], report_date) -> DataFrame:
    """Open amount per group split into aging buckets by days past due."""
    return rows.groupBy(*by).agg(*bucket_sums(_past_due(report_date), "RemainingInvoiceBalance"))


def aging_buckets(spark: SparkSession, location: str,
                  report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Open amount per customer in aging buckets by days past due at the report date."""
    return bucket_report(_rows(spark, location, report_date), ["CustomerCode"], report_date)


def aging_buckets_by_salesperson(spark: SparkSession, location: str,
                                 report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Aging buckets of open receivables per sales representative."""
    return bucket_report(_rows(spark, location, report_date, "SalespersonCode"), ["SalespersonCode"], report_date)


def aging_buckets_by_city(spark: SparkSession, location: str,
                          report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Aging buckets of open receivables per country and city of the owner's default address."""
    rows = _rows(spark, location, report_date, "CountryCode", "CityCode", "CityDescription")
    return rows.groupBy("CountryCode", "CityCode").agg(
        F.max("CityDescription").alias("city_description"),
        *bucket_sums(_past_due(report_date), "RemainingInvoiceBalance"))


def exposure(rows: DataFrame, by: list[str], report_date,
             with_customers: bool = False) -> DataFrame:
    """Open, overdue and amount-weighted days late per group (and distinct customers)."""
    due = F.col("PaymentDueDate")
    rem = F.col("RemainingInvoiceBalance")
    late = F.greatest(_past_due(report_date), F.lit(0))
    weighted = F.sum(F.when(due.isNotNull(), rem * late))
    dated = F.sum(F.when(due.isNotNull(), rem))
    return rows.groupBy(*by).agg(
        sum_money(rem).alias("open_amount"),
        sum_money(F.when(due < as_date(report_date), rem)).alias("overdue_amount"),
        F.count(F.lit(1)).alias("open_documents"),
        F.when(dated != 0, weighted.cast("double") / dated.cast("double"))
        .alias("weighted_days_late"),
        *([F.countDistinct("CustomerCode").alias("customers")] if with_customers else []))


def credit_exposure_by_customer(spark: SparkSession, location: str,
                                report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Open, overdue and weighted lateness per customer, for credit review."""
    return exposure(_rows(spark, location, report_date), ["CustomerCode"], report_date).select(
        "CustomerCode", "open_amount", "overdue_amount", "open_documents", "weighted_days_late")


def credit_exposure_by_salesperson(spark: SparkSession, location: str,
                                   report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Open, overdue and weighted lateness per representative's portfolio."""
    rows = _rows(spark, location, report_date, "SalespersonCode")
    return exposure(rows, ["SalespersonCode"], report_date, with_customers=True).select(
        "SalespersonCode", "customers", "open_amount", "overdue_amount", "open_documents",
        "weighted_days_late")


def concentration_risk(spark: SparkSession, location: str,
                       report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Customers ranked by open amount with the cumulative share of all open receivables."""
    per = (exposure(_rows(spark, location, report_date), ["CustomerCode"], report_date)
           .where(F.col("open_amount") > 0).select("CustomerCode", "open_amount"))
    ranked = global_rank(per, [F.col("open_amount").desc(), F.col("CustomerCode").asc()],
                         value="open_amount", cumulative="__cum", total="__all")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "CustomerCode", "open_amount",
                         (F.col("__cum").cast("double") / F.col("__all").cast("double"))
                         .alias("cumulative_share"))


def top_overdue_customers(spark: SparkSession, location: str, k: int = 100,
                          report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """The k customers with the largest overdue open amount."""
    per = (exposure(_rows(spark, location, report_date), ["CustomerCode"], report_date)
           .where(F.col("overdue_amount") > 0))
    return top_k(per, [F.col("overdue_amount").desc(), F.col("CustomerCode").asc()], k).select(
        "rank", "CustomerCode", "overdue_amount", "open_amount")


def top_open_documents(spark: SparkSession, location: str, k: int = 100,
                       report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """The k largest open items across all customers."""
    rows = _rows(spark, location, report_date, "ReferenceNumber", "DaysOverdue")
    order = [F.col("RemainingInvoiceBalance").desc(), F.col("transaction_id").asc(),
             F.col("CustomerCode").asc()]
    return top_k(rows, order, k).select("rank", "transaction_id", "CustomerCode",
                                        "ReferenceNumber", "RemainingInvoiceBalance",
                                        "DaysOverdue")


def overdue_by_customer_type(spark: SparkSession, location: str,
                             report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Open and overdue receivables per customer type."""
    rows = _rows(spark, location, report_date, "CustomerTypeCode", "CustomerTypeDescription", "DaysOverdue")
    rem = F.col("RemainingInvoiceBalance")
    return rows.groupBy("CustomerTypeCode").agg(
        F.max("CustomerTypeDescription").alias("customer_type_description"),
        F.countDistinct("CustomerCode").alias("customers"),
        sum_money(rem).alias("open_amount"),
        sum_money(F.when(F.col("DaysOverdue") < 0, rem)).alias("overdue_amount"))


def open_amount_by_company_office(spark: SparkSession, location: str,
                                  report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Open receivables per company and office."""
    rows = _rows(spark, location, report_date, "CompanyCode", "OfficeCode")
    return rows.groupBy(F.rtrim("CompanyCode").alias("CompanyCode"),
                        F.rtrim("OfficeCode").alias("OfficeCode")).agg(
        sum_money("RemainingInvoiceBalance").alias("open_amount"),
        F.count(F.lit(1)).alias("open_documents"),
        F.countDistinct("CustomerCode").alias("customers"))


def open_amount_by_source(spark: SparkSession, location: str,
                          report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Open receivables per source application label."""
    rows = _rows(spark, location, report_date, "ApplicationDescription", "DaysOverdue")
    rem = F.col("RemainingInvoiceBalance")
    return rows.groupBy("ApplicationDescription").agg(
        sum_money(rem).alias("open_amount"),
        sum_money(F.when(F.col("DaysOverdue") < 0, rem)).alias("overdue_amount"),
        F.count(F.lit(1)).alias("open_documents"))


def open_items_by_owner(spark: SparkSession, location: str,
                        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Open receivables per customer split by the account that owns the documents: the
    customer's own account and each linked vendor account aged under it."""
    rows = _rows(spark, location, report_date, "DaysOverdue")
    rem = F.col("RemainingInvoiceBalance")
    return rows.groupBy("CustomerCode", "owner_type_code", "owner_id").agg(
        sum_money(rem).alias("open_amount"),
        sum_money(F.when(F.col("DaysOverdue") < 0, rem)).alias("overdue_amount"),
        F.count(F.lit(1)).alias("open_documents"))


def collection_forecast(spark: SparkSession, location: str,
                        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Expected cash inflow per week; overdue items are expected in the report week."""
    rows = _rows(spark, location, report_date).where(F.col("PaymentDueDate").isNotNull())
    expected = F.greatest(F.col("PaymentDueDate"), as_date(report_date))
    return rows.groupBy(F.date_trunc("week", expected).cast("date").alias("week_start")).agg(
        sum_money("RemainingInvoiceBalance").alias("expected_amount"),
        F.count(F.lit(1)).alias("documents"))


QUANTILES = (0.5, 0.9, 0.99)


def approx_overdue_quantiles(spark: SparkSession, location: str,
                             report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Approximate quantiles of days past due over all open items (rank error ≤ 0.01 %)."""
    rows = _rows(spark, location, report_date).where(F.col("PaymentDueDate").isNotNull())
    qs = rows.agg(F.percentile_approx(_past_due(report_date), list(QUANTILES), 10000)
                  .alias("__q"))
    pairs = F.array(*[F.struct(F.lit(q).alias("quantile"),
                                F.col("__q")[i].cast("int").alias("days_past_due"))
                       for i, q in enumerate(QUANTILES)])
    return qs.select(F.explode(pairs).alias("__z")).select("__z.quantile", "__z.days_past_due")


def approx_distinct_debtors(spark: SparkSession, location: str,
                            report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Approximate distinct debtors per representative (HyperLogLog++, 1 % relative error)."""
    rows = _rows(spark, location, report_date, "SalespersonCode")
    return rows.groupBy("SalespersonCode").agg(
        F.approx_count_distinct("CustomerCode", rsd=0.01).alias("debtors"))


def ledger_reconciliation(spark: SparkSession, location: str,
                          report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Each positive customer balance against what the literal and reconciled reports allocate."""
    t = load_tables(spark, location)
    bal = balances_of(t).where(F.col("total_balance") > 0).select("customer_code", "total_balance")

    def allocated(mode: str, name: str) -> DataFrame:
        return (report_rows(t, report_date, mode, columns=_ITEM).groupBy(F.col("CustomerCode").alias("customer_code"))
                .agg(F.sum("RemainingInvoiceBalance").alias(name)))

    out = (bal.join(allocated(LITERAL, "__lit"), "customer_code", "left")
           .join(allocated(RECONCILED, "__rec"), "customer_code", "left"))
    lit = F.coalesce(F.col("__lit"), F.lit(0)).cast(TOTAL)
    rec = F.coalesce(F.col("__rec"), F.lit(0)).cast(TOTAL)
    return out.select("customer_code", "total_balance", lit.alias("allocated_literal"),
                      rec.alias("allocated_reconciled"),
                      (F.col("total_balance") - rec).cast(TOTAL).alias("gap"))


def boundary_ties(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents sharing date and reference that straddle the FIFO cut."""
    t = load_tables(spark, location)
    rows = (consolidated_of(t, docs=narrow_documents(t)).where(F.col("total_balance") > 0)
            .select("customer_code", "transaction_date", "reference_number", "current_balance",
                    "total_balance"))
    ran = running_sum(rows, ["customer_code"], report_order(), "current_balance")
    a, r, tb = F.col("current_balance"), F.col("running_balance"), F.col("total_balance")
    kept = F.when((r - a) < tb, F.when(r <= tb, a).otherwise(tb - (r - a)))
    groups = ran.groupBy("customer_code", "transaction_date", "reference_number").agg(
        F.count(F.lit(1)).cast("int").alias("rows"),
        sum_money("current_balance").alias("group_amount"),
        F.max("total_balance").alias("total_balance"),
        F.max("running_balance").alias("running_balance"),
        sum_money(kept).alias("literal_open"))
    g, rr, tt = F.col("group_amount"), F.col("running_balance"), F.col("total_balance")
    return (groups.where((F.col("rows") >= 2) & ((rr - g) < tt) & (tt < rr))
            .select("customer_code", "transaction_date", "reference_number", "rows",
                    "group_amount", "total_balance", "running_balance", "literal_open",
                    (tt - (rr - g)).cast(TOTAL).alias("fair_open")))


def vendor_balance_mismatches(spark: SparkSession, location: str) -> DataFrame:
    """Linked-vendor rows the literal report drops or values with another account's balance."""
    t = load_tables(spark, location)
    bal = balances_of(t).select(F.col("customer_code").alias("__code"),
                                F.col("total_balance").alias("__own"))
    rows = (consolidated_of(t, docs=narrow_documents(t)).where((F.col("branch") == "vendor")
                                     & (F.col("owner_id") != F.col("customer_code")))
            .select("transaction_id", "customer_code", "owner_id",
                    F.col("total_balance").alias("literal_balance")))
    out = rows.join(bal, F.col("customer_code") == F.col("__code"), "left").withColumn(
        "customer_balance", F.coalesce(F.col("__own"), F.lit(0)).cast(TOTAL))
    lit, own = F.col("literal_balance"), F.col("customer_balance")
    return out.select("transaction_id", "customer_code", "owner_id", "literal_balance",
                      "customer_balance",
                      F.when(lit <= 0, F.lit("dropped")).when(lit != own, F.lit("misvalued"))
                      .otherwise(F.lit("coincident")).alias("outcome"))


def _bucket_sql(alias: str = "b") -> str:
    p = f"(DATE '{DEFAULT_REPORT_DATE.isoformat()}' - PaymentDueDate)"
    conds = {"not_due": f"{p} <= 0", "days_1_30": f"{p} BETWEEN 1 AND 30",
             "days_31_60": f"{p} BETWEEN 31 AND 60", "days_61_90": f"{p} BETWEEN 61 AND 90",
             "over_90": f"{p} > 90", "no_due_date": "PaymentDueDate IS NULL"}
    cols = [f"CAST(coalesce(sum(CASE WHEN {c} THEN RemainingInvoiceBalance END), 0)"
            f" AS DECIMAL(38,2)) AS {name}" for name, c in conds.items()]
    cols.append("CAST(coalesce(sum(RemainingInvoiceBalance), 0) AS DECIMAL(38,2)) AS total_open")
    return ", ".join(cols)


_D = f"DATE '{DEFAULT_REPORT_DATE.isoformat()}'"

AGING_BUCKETS_SQL = report_ctes() + f"SELECT CustomerCode, {_bucket_sql()} FROM rep GROUP BY 1"

AGING_BUCKETS_BY_SALESPERSON_SQL = (report_ctes()
                                    + f"SELECT SalespersonCode, {_bucket_sql()} FROM rep GROUP BY 1")

AGING_BUCKETS_BY_CITY_SQL = report_ctes() + f"""
SELECT CountryCode, CityCode, max(CityDescription) AS city_description, {_bucket_sql()}
FROM rep GROUP BY 1, 2"""

_EXPOSURE_SQL = f"""
  CAST(coalesce(sum(RemainingInvoiceBalance), 0) AS DECIMAL(38,2)) AS open_amount,
  CAST(coalesce(sum(CASE WHEN PaymentDueDate < {_D} THEN RemainingInvoiceBalance END), 0)
       AS DECIMAL(38,2)) AS overdue_amount,
  count(*) AS open_documents,
  CASE WHEN sum(CASE WHEN PaymentDueDate IS NOT NULL THEN RemainingInvoiceBalance END) <> 0
       THEN CAST(sum(CASE WHEN PaymentDueDate IS NOT NULL THEN RemainingInvoiceBalance
                          * greatest({_D} - PaymentDueDate, 0) END) AS DOUBLE)
            / CAST(sum(CASE WHEN PaymentDueDate IS NOT NULL THEN RemainingInvoiceBalance END)
                   AS DOUBLE) END AS weighted_days_late"""

CREDIT_EXPOSURE_BY_CUSTOMER_SQL = report_ctes() + f"""
SELECT CustomerCode, {_EXPOSURE_SQL} FROM rep GROUP BY 1"""

CREDIT_EXPOSURE_BY_SALESPERSON_SQL = report_ctes() + f"""
SELECT SalespersonCode, count(DISTINCT CustomerCode) AS customers, {_EXPOSURE_SQL}
FROM rep GROUP BY 1"""

CONCENTRATION_RISK_SQL = report_ctes() + f""",
per AS (SELECT CustomerCode, {_EXPOSURE_SQL} FROM rep GROUP BY 1 HAVING open_amount > 0)
SELECT CAST(row_number() OVER (ORDER BY open_amount DESC, CustomerCode) AS INTEGER) AS rank,
       CustomerCode, open_amount,
       CAST(sum(open_amount) OVER (ORDER BY open_amount DESC, CustomerCode
                                   ROWS UNBOUNDED PRECEDING) AS DOUBLE)
       / CAST(sum(open_amount) OVER () AS DOUBLE) AS cumulative_share
FROM per"""

TOP_OVERDUE_CUSTOMERS_SQL = report_ctes() + f""",
per AS (SELECT CustomerCode, {_EXPOSURE_SQL} FROM rep GROUP BY 1 HAVING overdue_amount > 0)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY overdue_amount DESC, CustomerCode) AS INTEGER) AS rank,
         CustomerCode, overdue_amount, open_amount FROM per)
WHERE rank <= 100"""

TOP_OPEN_DOCUMENTS_SQL = report_ctes() + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY RemainingInvoiceBalance DESC, transaction_id,
                                          CustomerCode) AS INTEGER) AS rank,
         transaction_id, CustomerCode, ReferenceNumber, RemainingInvoiceBalance, DaysOverdue
  FROM rep)
WHERE rank <= 100"""

OVERDUE_BY_CUSTOMER_TYPE_SQL = report_ctes() + """
SELECT CustomerTypeCode, max(CustomerTypeDescription) AS customer_type_description,
       count(DISTINCT CustomerCode) AS customers,
       CAST(coalesce(sum(RemainingInvoiceBalance), 0) AS DECIMAL(38,2)) AS open_amount,
       CAST(coalesce(sum(CASE WHEN DaysOverdue < 0 THEN RemainingInvoiceBalance END), 0)
            AS DECIMAL(38,2)) AS overdue_amount
FROM rep GROUP BY 1"""

OPEN_AMOUNT_BY_COMPANY_OFFICE_SQL = report_ctes() + """
SELECT rtrim(CompanyCode, ' ') AS CompanyCode, rtrim(OfficeCode, ' ') AS OfficeCode,
       CAST(coalesce(sum(RemainingInvoiceBalance), 0) AS DECIMAL(38,2)) AS open_amount,
       count(*) AS open_documents, count(DISTINCT CustomerCode) AS customers
FROM rep GROUP BY 1, 2"""

OPEN_AMOUNT_BY_SOURCE_SQL = report_ctes() + """
SELECT ApplicationDescription,
       CAST(coalesce(sum(RemainingInvoiceBalance), 0) AS DECIMAL(38,2)) AS open_amount,
       CAST(coalesce(sum(CASE WHEN DaysOverdue < 0 THEN RemainingInvoiceBalance END), 0)
            AS DECIMAL(38,2)) AS overdue_amount,
       count(*) AS open_documents
FROM rep GROUP BY 1"""

OPEN_ITEMS_BY_OWNER_SQL = report_ctes() + """
SELECT CustomerCode, owner_type_code, owner_id,
       CAST(coalesce(sum(RemainingInvoiceBalance), 0) AS DECIMAL(38,2)) AS open_amount,
       CAST(coalesce(sum(CASE WHEN DaysOverdue < 0 THEN RemainingInvoiceBalance END), 0)
            AS DECIMAL(38,2)) AS overdue_amount,
       count(*) AS open_documents
FROM rep GROUP BY 1, 2, 3"""

COLLECTION_FORECAST_SQL = report_ctes() + f"""
SELECT CAST(date_trunc('week', greatest(PaymentDueDate, {_D})) AS DATE) AS week_start,
       CAST(coalesce(sum(RemainingInvoiceBalance), 0) AS DECIMAL(38,2)) AS expected_amount,
       count(*) AS documents
FROM rep WHERE PaymentDueDate IS NOT NULL GROUP BY 1"""

APPROX_DISTINCT_DEBTORS_SQL = report_ctes() + """
SELECT SalespersonCode, count(DISTINCT CustomerCode) AS debtors FROM rep GROUP BY 1"""

LEDGER_RECONCILIATION_SQL = report_ctes(reconciled=True) + """
SELECT b.customer_code, b.total_balance,
       CAST(coalesce(l.s, 0) AS DECIMAL(38,2)) AS allocated_literal,
       CAST(coalesce(r.s, 0) AS DECIMAL(38,2)) AS allocated_reconciled,
       CAST(b.total_balance - coalesce(r.s, 0) AS DECIMAL(38,2)) AS gap
FROM bal b
LEFT JOIN (SELECT CustomerCode, sum(RemainingInvoiceBalance) AS s FROM rep GROUP BY 1) l
       ON l.CustomerCode = b.customer_code
LEFT JOIN (SELECT CustomerCode, sum(RemainingInvoiceBalance) AS s FROM rrep GROUP BY 1) r
       ON r.CustomerCode = b.customer_code
WHERE b.total_balance > 0"""

BOUNDARY_TIES_SQL = report_ctes() + """,
tied AS (
  SELECT customer_code, transaction_date, reference_number, count(*) AS n,
         CAST(coalesce(sum(current_balance), 0) AS DECIMAL(38,2)) AS group_amount,
         max(total_balance) AS total_balance, max(running_balance) AS running_balance,
         CAST(coalesce(sum(CASE WHEN running_balance - current_balance < total_balance THEN
             CASE WHEN running_balance <= total_balance THEN current_balance
                  ELSE total_balance - (running_balance - current_balance) END END), 0)
             AS DECIMAL(38,2)) AS literal_open
  FROM ranked GROUP BY 1, 2, 3)
SELECT customer_code, transaction_date, reference_number, CAST(n AS INTEGER) AS rows,
       group_amount, total_balance, running_balance, literal_open,
       CAST(total_balance - (running_balance - group_amount) AS DECIMAL(38,2)) AS fair_open
FROM tied
WHERE n >= 2 AND running_balance - group_amount < total_balance
  AND total_balance < running_balance"""

VENDOR_BALANCE_MISMATCHES_SQL = report_ctes() + """
SELECT c.transaction_id, c.customer_code, c.owner_id, c.total_balance AS literal_balance,
       CAST(coalesce(b.total_balance, 0) AS DECIMAL(38,2)) AS customer_balance,
       CASE WHEN c.total_balance <= 0 THEN 'dropped'
            WHEN c.total_balance <> coalesce(b.total_balance, 0) THEN 'misvalued'
            ELSE 'coincident' END AS outcome
FROM cons c LEFT JOIN bal b ON b.customer_code = c.customer_code
WHERE c.branch = 'vendor' AND c.owner_id <> c.customer_code"""

