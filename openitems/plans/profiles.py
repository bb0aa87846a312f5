"""Account and document lookups the report relies on, as jobs of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.enrich import account_profile as _profile
from ..operators.enrich import latest_salesperson as _latest
from ..operators.enrich import with_descriptions
from ..sources.tables import load_tables
from .sql_common import CLEAN_TABLES_SQL, with_ctes


def latest_salesperson(spark: SparkSession, location: str) -> DataFrame:
    """Current sales representative per account."""
    t = load_tables(spark, location)
    return _latest(t.assignments, t.labels)


def account_profile(spark: SparkSession, location: str) -> DataFrame:
    """Report owner columns per account: name, terms, type, representative, address, attributes."""
    t = load_tables(spark, location)
    return _profile(t.master, t.descriptions, t.addresses, t.defaults, t.attributes,
                    t.assignments, t.labels)


def document_descriptions(spark: SparkSession, location: str) -> DataFrame:
    """Each document's report description and source label."""
    t = load_tables(spark, location)
    docs = t.documents.select("transaction_id", "application_id", "application_code",
                              "debit_reason_code", "line_description")
    return with_descriptions(docs, t.headers, t.labels).select(
        "transaction_id", "Description", "ApplicationDescription")


# Labels in the report language and the representative ranking.
LOOKUPS_SQL = """
lab AS (
  SELECT label_kind, code, max(description) AS description
  FROM labels WHERE lang_code = 'TR' GROUP BY label_kind, code),
rep_names AS (
  SELECT code, max(description) AS description
  FROM labels WHERE label_kind = 'salesperson' GROUP BY code),
latest AS (
  SELECT account_type_code, account_id, representative_id, full_name FROM (
    SELECT a.account_type_code, a.account_id, a.representative_id, n.description AS full_name,
           row_number() OVER (PARTITION BY a.account_type_code, a.account_id
                              ORDER BY a.start_date DESC NULLS LAST,
                                       a.representative_id DESC) AS rk
    FROM assign a JOIN rep_names n ON n.code = a.representative_id)
  WHERE rk = 1),
profile AS (
  SELECT m.account_type_code, m.account_id,
         coalesce(dn.account_name, '') AS CustomerDescription,
         m.payment_term AS PaymentTerm,
         coalesce(m.avg_days_debit, 0) AS AverageDay_Debit,
         coalesce(m.avg_due_date_debit, DATE '1900-01-01') AS AverageDueDate_Debit,
         m.sales_channel_code AS SalesChannelCode,
         coalesce(l.representative_id, '') AS SalespersonCode,
         coalesce(l.full_name, '') AS SalespersonFullName,
         m.customer_type_code AS CustomerTypeCode,
         coalesce(ct.description, '') AS CustomerTypeDescription,
         coalesce(ad.address_type_code, '') AS AddressTypeCode,
         coalesce(ad.address_type_description, '') AS AddressTypeDescription,
         coalesce(ad.address, '') AS Address, coalesce(ad.zip_code, '') AS ZipCode,
         coalesce(ad.district_code, '') AS DistrictCode,
         coalesce(ad.district_description, '') AS DistrictDescription,
         coalesce(ad.city_code, '') AS CityCode,
         coalesce(ad.city_description, '') AS CityDescription,
         coalesce(ad.state_code, '') AS StateCode,
         coalesce(ad.state_description, '') AS StateDescription,
         coalesce(ad.country_code, '') AS CountryCode,
         coalesce(ad.country_description, '') AS CountryDescription,
         coalesce(ad.tax_office_code, '') AS TaxOfficeCode,
         coalesce(ad.tax_office_description, '') AS TaxOfficeDescription,
         coalesce(ad.tax_number, '') AS TaxNumber,
         att.attribute01 AS ATAtt01, att.attribute02 AS ATAtt02, att.attribute03 AS ATAtt03,
         att.attribute04 AS ATAtt04, att.attribute05 AS ATAtt05
  FROM master m
  LEFT JOIN descr dn ON dn.account_type_code = m.account_type_code
                    AND dn.account_id = m.account_id AND dn.lang_code = 'TR'
  LEFT JOIN lab ct ON ct.label_kind = 'customer_type'
                  AND ct.code = CAST(m.customer_type_code AS VARCHAR)
  LEFT JOIN latest l ON l.account_type_code = m.account_type_code
                    AND l.account_id = m.account_id
  LEFT JOIN (SELECT d.account_type_code, d.account_id, a.*
             FROM defs d JOIN addr a ON a.address_link_id = d.address_link_id) ad
         ON ad.account_type_code = m.account_type_code AND ad.account_id = m.account_id
  LEFT JOIN attrs att ON att.account_type_code = m.account_type_code
                    AND att.account_id = m.account_id),
described AS (
  SELECT d.*,
    CASE WHEN d.line_description IS NULL THEN NULL ELSE
      coalesce(CASE WHEN d.application_code = 'Invoi' THEN pl.description END, '')
      || CASE WHEN (d.application_code IS NOT NULL AND d.application_code <> 'Invoi')
                   OR (d.debit_reason_code IS NOT NULL AND rtrim(d.debit_reason_code, ' ') = '')
              THEN '' ELSE ' - ' END
      || coalesce(rl.description, '')
      || CASE WHEN rtrim(d.line_description, ' ') = '' THEN '' ELSE ' - ' END
      || d.line_description END AS Description,
    coalesce(sl.description, '') AS ApplicationDescription
  FROM docs d
  LEFT JOIN heads h ON h.invoice_header_id = d.application_id AND d.application_code = 'Invoi'
  LEFT JOIN lab pl ON pl.label_kind = 'process' AND pl.code = h.process_code
  LEFT JOIN lab rl ON rl.label_kind = 'debit_reason' AND rl.code = d.debit_reason_code
  LEFT JOIN lab sl ON sl.label_kind = 'source' AND sl.code = d.application_code)"""

LATEST_SALESPERSON_SQL = with_ctes(CLEAN_TABLES_SQL, LOOKUPS_SQL) + """
SELECT account_type_code, account_id, representative_id, full_name FROM latest"""

ACCOUNT_PROFILE_SQL = with_ctes(CLEAN_TABLES_SQL, LOOKUPS_SQL) + """
SELECT * FROM profile"""

DOCUMENT_DESCRIPTIONS_SQL = with_ctes(CLEAN_TABLES_SQL, LOOKUPS_SQL) + """
SELECT transaction_id, Description, ApplicationDescription FROM described"""
