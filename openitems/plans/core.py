"""Balances, consolidated documents and the minimal FIFO slice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.balances import customer_balances as _balances
from ..operators.documents import LITERAL, consolidated_documents as _consolidate
from ..operators.fifo import closure_labels, fifo_allocate, report_order, running_sum
from ..sources.tables import ErpTables, load_tables
from .sql_common import BALANCES_SQL, CLEAN_TABLES_SQL, CONSOLIDATED_SQL, with_ctes

CONSOLIDATED_COLUMNS = ["transaction_id", "branch", "customer_code", "owner_type_code",
                        "owner_id", "transaction_date", "reference_number", "current_balance",
                        "total_balance"]


# What the balance-only jobs read of each document besides its ID.
DOCUMENT_COLUMNS = ["account_type_code", "account_id", "transaction_date", "reference_number",
                    "current_balance"]


def balances_of(t: ErpTables) -> DataFrame:
    return _balances(t.narrow("general_ledger", "account_type_code", "account_id", "amount_debit",
                              "amount_credit"), t.relations)


def narrow_documents(t: ErpTables, *more: str) -> DataFrame:
    """Documents with what their settlement needs, and the given columns."""
    return t.narrow("account_transactions", *DOCUMENT_COLUMNS, *more)


def _consolidated_narrow(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return consolidated_of(t, docs=narrow_documents(t))


def consolidated_of(t: ErpTables, mode: str = LITERAL, docs: DataFrame | None = None) -> DataFrame:
    docs = t.documents if docs is None else docs
    return _consolidate(docs, t.master, t.relations, balances_of(t), mode)


def customer_balances(spark: SparkSession, location: str) -> DataFrame:
    """Net ledger balance per customer code, linked vendors' ledger rows included."""
    return balances_of(load_tables(spark, location)).select(
        "customer_code", "amount_debit", "amount_credit", "total_balance")


def consolidated_documents(spark: SparkSession, location: str) -> DataFrame:
    """Customer and linked-vendor document rows with owner and ledger balance, unfiltered."""
    return _consolidated_narrow(spark, location).select(*CONSOLIDATED_COLUMNS)


def open_invoices(spark: SparkSession, location: str) -> DataFrame:
    """Open customer invoices and their open amounts, settling each balance newest first."""
    rows = (_consolidated_narrow(spark, location)
            .where((F.col("branch") == "customer") & (F.col("total_balance") > 0))
            .select("transaction_id", "customer_code", "transaction_date", "reference_number",
                    "current_balance", "total_balance"))
    return fifo_allocate(rows).select(
        "transaction_id", "customer_code", "transaction_date", "reference_number",
        "current_balance", "total_balance", "running_balance", "remaining_invoice_balance")


def closure_status(spark: SparkSession, location: str) -> DataFrame:
    """Every consolidated document labelled open, partial or closed, with its open amount.

    Rows with a positive balance are summed exactly as the report sums them (its balance filter
    comes before the running sum), so the open and partial rows are the report's rows. Rows whose
    balance is not positive are always closed; their running sum is taken among themselves.
    """
    rows = (_consolidated_narrow(spark, location)
            .select("transaction_id", "branch", "customer_code", "transaction_date",
                    "reference_number", "current_balance", "total_balance")
            .withColumn("__positive", F.coalesce(F.col("total_balance") > 0, F.lit(False))))
    ran = running_sum(rows, ["customer_code", "__positive"], report_order(), "current_balance")
    return closure_labels(ran).select("transaction_id", "branch", "customer_code",
                                      "running_balance", "status", "open_amount")


_BASE_SQL = with_ctes(CLEAN_TABLES_SQL, BALANCES_SQL, CONSOLIDATED_SQL)

CUSTOMER_BALANCES_SQL = with_ctes(CLEAN_TABLES_SQL, BALANCES_SQL) + """
SELECT customer_code, amount_debit, amount_credit, total_balance FROM bal"""

CONSOLIDATED_DOCUMENTS_SQL = _BASE_SQL + """
SELECT transaction_id, branch, customer_code, owner_type_code, owner_id, transaction_date,
       reference_number, current_balance, total_balance
FROM cons"""

OPEN_INVOICES_SQL = _BASE_SQL + """,
ranked AS (
  SELECT *, CAST(sum(current_balance) OVER (
              PARTITION BY customer_code
              ORDER BY transaction_date DESC NULLS LAST, reference_number DESC NULLS LAST)
            AS DECIMAL(38,2)) AS running_balance
  FROM cons WHERE branch = 'customer' AND total_balance > 0)
SELECT transaction_id, customer_code, transaction_date, reference_number, current_balance,
       total_balance, running_balance,
       CAST(CASE WHEN running_balance <= total_balance THEN current_balance
                 ELSE total_balance - (running_balance - current_balance) END
            AS DECIMAL(38,2)) AS remaining_invoice_balance
FROM ranked WHERE running_balance - current_balance < total_balance"""

CLOSURE_STATUS_SQL = _BASE_SQL + """,
ranked AS (
  SELECT *, CAST(sum(current_balance) OVER (
              PARTITION BY customer_code, coalesce(total_balance > 0, false)
              ORDER BY transaction_date DESC NULLS LAST, reference_number DESC NULLS LAST)
            AS DECIMAL(38,2)) AS running_balance
  FROM cons),
labelled AS (
  SELECT *, CASE
      WHEN total_balance > 0 AND running_balance - current_balance < total_balance
           AND running_balance <= total_balance THEN 'open'
      WHEN total_balance > 0 AND running_balance - current_balance < total_balance
           AND total_balance < running_balance THEN 'partial'
      ELSE 'closed' END AS status
  FROM ranked)
SELECT transaction_id, branch, customer_code, running_balance, status,
       CAST(CASE status WHEN 'open' THEN current_balance
                        WHEN 'partial' THEN total_balance - (running_balance - current_balance)
                        ELSE 0 END AS DECIMAL(38,2)) AS open_amount
FROM labelled"""
