"""The 45-column open-item aging report, in its literal and reconciled forms.

Plan: consolidate narrow document rows, filter positive balances, run the skew-safe running sum,
keep open rows, and only then enrich the (much smaller) open set with document descriptions and the
owner's profile. Each lookup is on a unique key, so enriching after the filter gives the same rows
as enriching first, at a fraction of the shuffle volume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import DEFAULT_REPORT_DATE, days_overdue
from ..operators.documents import LITERAL, RECONCILED
from ..operators.enrich import (PROFILE_COLUMNS, REPORT_LANG, account_profile,
                                with_descriptions, with_source)
from ..operators.fifo import fifo_allocate, report_order
from ..sources.schema import SCHEMAS
from ..sources.tables import ErpTables, load_tables
from .core import DOCUMENT_COLUMNS, consolidated_of, narrow_documents
from .profiles import LOOKUPS_SQL
from .sql_common import (BALANCES_SQL, CLEAN_TABLES_SQL, CONSOLIDATED_SQL, REPORT_ROWS_SQL,
                         with_ctes)

REPORT_COLUMNS = [
    "CustomerCode", "CustomerDescription", "CompanyCode", "OfficeCode", "TransactionDate",
    "ReferenceNumber", "RefNumber", "PaymentDueDate", "DaysOverdue", "Description", "AmountDebit",
    "CurrentBalance", "TotalBalance", "PaymentTerm", "AverageDay_Debit", "AverageDueDate_Debit",
    "SalesChannelCode", "SalespersonCode", "SalespersonFullName", "CustomerTypeCode",
    "CustomerTypeDescription", "AddressTypeCode", "AddressTypeDescription", "Address", "ZipCode",
    "DistrictCode", "DistrictDescription", "CityCode", "CityDescription", "StateCode",
    "StateDescription", "CountryCode", "CountryDescription", "TaxOfficeCode",
    "TaxOfficeDescription", "TaxNumber", "ATAtt01", "ATAtt02", "ATAtt03", "ATAtt04", "ATAtt05",
    "ApplicationCode", "ApplicationDescription", "RunningBalance", "RemainingInvoiceBalance",
]

# Document columns the report carries, as the report names them.
_DOC_RENAMES = {
    "customer_code": "CustomerCode", "company_code": "CompanyCode", "office_code": "OfficeCode",
    "transaction_date": "TransactionDate", "reference_number": "ReferenceNumber",
    "ref_number": "RefNumber", "payment_due_date": "PaymentDueDate",
    "amount_debit": "AmountDebit", "current_balance": "CurrentBalance",
    "total_balance": "TotalBalance", "application_code": "ApplicationCode",
    "running_balance": "RunningBalance", "remaining_invoice_balance": "RemainingInvoiceBalance",
}
# Columns that tell where a report row comes from.
ROW_KEY = ["transaction_id", "branch", "owner_type_code", "owner_id"]
# What the report reads of a document to describe it.
_DESCRIBED_BY = {
    "DaysOverdue": ["payment_due_date"],
    "Description": ["application_id", "application_code", "debit_reason_code", "line_description"],
    "ApplicationDescription": ["application_code"],
}


def _document_columns(columns: Collection[str]) -> list[str]:
    """Document columns that the wanted report columns need beyond those the settlement reads."""
    wanted = {c for c, name in _DOC_RENAMES.items() if name in columns}
    wanted.update(c for name, needs in _DESCRIBED_BY.items() if name in columns for c in needs)
    return [c for c in SCHEMAS["account_transactions"].names
            if c in wanted and c not in DOCUMENT_COLUMNS]


def open_items(t: ErpTables, mode: str = LITERAL,
               columns: Collection[str] = REPORT_COLUMNS) -> DataFrame:
    """Open document rows with running and remaining balances, before enrichment.

    Of the documents only what the wanted report ``columns`` need is read.
    """
    more = _document_columns(columns)
    docs = narrow_documents(t, *more)
    rows = (consolidated_of(t, mode, docs)
            .select(*ROW_KEY, "customer_code", "transaction_date", "reference_number",
                    "current_balance", "total_balance", *more)
            .where(F.col("total_balance") > 0))
    if mode == RECONCILED:
        rows = rows.where(F.col("current_balance") > 0)
        levels = report_order(unique_by="transaction_id")
    else:
        levels = report_order()
    return fifo_allocate(rows, levels=levels)


def enrich_open_items(t: ErpTables, items: DataFrame,
                      report_date: dt.date | str = DEFAULT_REPORT_DATE, lang: str = REPORT_LANG,
                      columns: Collection[str] = REPORT_COLUMNS) -> DataFrame:
    """Add the wanted description and owner profile columns; keeps ``transaction_id``, ``branch``
    and the owner key next to them."""
    full = items
    if "Description" in columns:
        full = with_descriptions(full, t.headers, t.labels, lang)
    elif "ApplicationDescription" in columns:
        full = with_source(full, t.labels, lang)
    if set(PROFILE_COLUMNS) & set(columns):
        profile = account_profile(t.master, t.descriptions, t.addresses, t.defaults, t.attributes,
                                  t.assignments, t.labels, lang, columns)
        full = full.join(profile.withColumnsRenamed(
            {"account_type_code": "owner_type_code", "account_id": "owner_id"}),
            ["owner_type_code", "owner_id"], "left")
    if "DaysOverdue" in columns:
        full = full.withColumn("DaysOverdue", days_overdue("payment_due_date", report_date))
    return full.withColumnsRenamed(_DOC_RENAMES).select(
        *ROW_KEY, *[c for c in REPORT_COLUMNS if c in columns])


def report_rows(t: ErpTables, report_date: dt.date | str = DEFAULT_REPORT_DATE,
                mode: str = LITERAL, lang: str = REPORT_LANG,
                columns: Collection[str] = REPORT_COLUMNS) -> DataFrame:
    """Report rows with their document key (``transaction_id``, ``branch``) and owner.

    Only the tables and columns behind the wanted report ``columns`` are read.
    """
    return enrich_open_items(t, open_items(t, mode, columns), report_date, lang, columns)


def aging_report(spark: SparkSession, location: str,
                 report_date: dt.date | str = DEFAULT_REPORT_DATE,
                 lang: str = REPORT_LANG) -> DataFrame:
    """Open items of every customer and linked vendor, 45 columns, exactly as the ERP report
    computes them: balances looked up by the owner's code, ties sharing one running sum. Names and
    labels are in ``lang``."""
    return report_rows(load_tables(spark, location), report_date, lang=lang).select(*REPORT_COLUMNS)


def aging_report_detail(spark: SparkSession, location: str,
                        report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """The literal report with each row's document key (``transaction_id`` and ``branch``, the
    customer or linked-vendor side it came from) and the account that owns the document, so rows
    can be traced back to their source and joined to other document-level results."""
    return report_rows(load_tables(spark, location), report_date)


def aging_report_reconciled(spark: SparkSession, location: str,
                            report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """The report corrected to agree with the ledger: vendor rows take the balance of the customer
    they are aged under (type-1 links and documents only), only positive documents take part, and
    ties are ordered by transaction ID so each row gets its own running sum."""
    return report_rows(load_tables(spark, location), report_date, RECONCILED).select(
        *REPORT_COLUMNS)


_REPORT_SELECT = """
SELECT r.transaction_id, r.branch, r.owner_type_code, r.owner_id,
       r.customer_code AS CustomerCode, p.CustomerDescription, r.company_code AS CompanyCode,
       r.office_code AS OfficeCode, r.transaction_date AS TransactionDate,
       r.reference_number AS ReferenceNumber, r.ref_number AS RefNumber,
       r.payment_due_date AS PaymentDueDate,
       CAST(r.payment_due_date - DATE '{date}' AS INTEGER) AS DaysOverdue,
       ds.Description, r.amount_debit AS AmountDebit, r.current_balance AS CurrentBalance,
       r.total_balance AS TotalBalance, p.PaymentTerm, p.AverageDay_Debit,
       p.AverageDueDate_Debit, p.SalesChannelCode, p.SalespersonCode, p.SalespersonFullName,
       p.CustomerTypeCode, p.CustomerTypeDescription, p.AddressTypeCode,
       p.AddressTypeDescription, p.Address, p.ZipCode, p.DistrictCode, p.DistrictDescription,
       p.CityCode, p.CityDescription, p.StateCode, p.StateDescription, p.CountryCode,
       p.CountryDescription, p.TaxOfficeCode, p.TaxOfficeDescription, p.TaxNumber,
       p.ATAtt01, p.ATAtt02, p.ATAtt03, p.ATAtt04, p.ATAtt05,
       r.stored_application_code AS ApplicationCode, ds.ApplicationDescription,
       r.running_balance AS RunningBalance, r.remaining_invoice_balance AS RemainingInvoiceBalance
FROM report r
JOIN profile p ON p.account_type_code = r.owner_type_code AND p.account_id = r.owner_id
JOIN described ds ON ds.transaction_id = r.transaction_id"""

_REPORT_COLUMNS_SQL = ", ".join(REPORT_COLUMNS)

# Reconciled: balance of the row's own customer code, type-1 links and documents only, positive
# documents, and a unique order.
RECONCILED_ROWS_SQL = """
rcons0 AS (
  SELECT d.*, 'customer' AS branch, d.account_id AS customer_code, 3 AS owner_type_code,
         d.account_id AS owner_id
  FROM docs d
  WHERE d.account_type_code = 3
    AND d.account_id IN (SELECT account_id FROM master WHERE account_type_code = 3)
  UNION ALL
  SELECT d.*, 'vendor', r.account_id, 1, r.vendor_code
  FROM docs d JOIN rel r ON r.vendor_type_code = 1 AND d.account_type_code = 1
                        AND r.vendor_code = d.account_id
  WHERE r.vendor_code IN (SELECT account_id FROM master WHERE account_type_code = 1)),
rcons AS (
  SELECT c.*, CAST(coalesce(b.total_balance, 0) AS DECIMAL(38,2)) AS total_balance
  FROM rcons0 c LEFT JOIN bal b ON b.customer_code = c.customer_code
  WHERE rtrim(c.owner_id, ' ') <> ''),
rranked AS (
  SELECT *, CAST(sum(current_balance) OVER (
              PARTITION BY customer_code
              ORDER BY transaction_date DESC NULLS LAST, reference_number DESC NULLS LAST,
                       transaction_id DESC
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
            AS running_balance
  FROM rcons WHERE total_balance > 0 AND current_balance > 0),
rreport AS (
  SELECT *, CAST(CASE WHEN running_balance <= total_balance THEN current_balance
                      ELSE total_balance - (running_balance - current_balance) END
                 AS DECIMAL(38,2)) AS remaining_invoice_balance
  FROM rranked WHERE running_balance - current_balance < total_balance)"""


def report_ctes(report_date=DEFAULT_REPORT_DATE, reconciled: bool = False) -> str:
    """SQL defining ``rep``: the report rows with their document key, at one report date.
    With ``reconciled`` it also defines ``rrep``, the reconciled report's rows."""
    date = report_date.isoformat() if hasattr(report_date, "isoformat") else str(report_date)
    parts = [CLEAN_TABLES_SQL, BALANCES_SQL, CONSOLIDATED_SQL, REPORT_ROWS_SQL, LOOKUPS_SQL,
             "rep AS (" + _REPORT_SELECT.format(date=date) + ")"]
    if reconciled:
        parts += [RECONCILED_ROWS_SQL, "rrep AS (" + _REPORT_SELECT.format(date=date)
                  .replace("FROM report r", "FROM rreport r") + ")"]
    return with_ctes(*parts)


AGING_REPORT_SQL = report_ctes() + f"SELECT {_REPORT_COLUMNS_SQL} FROM rep"

AGING_REPORT_DETAIL_SQL = report_ctes() + f"SELECT transaction_id, branch, owner_type_code, owner_id, {_REPORT_COLUMNS_SQL} FROM rep"

AGING_REPORT_RECONCILED_SQL = report_ctes(reconciled=True) + f"SELECT {_REPORT_COLUMNS_SQL} FROM rrep"
