"""Descriptive columns of the report: labels, representatives, account profiles, descriptions.

``code_labels`` is a fixed list of a few dozen codes that does not grow with the data, so label
lookups are broadcast. Every other lookup is keyed by account or document and is left to the
planner (AQE broadcasts a side only once its measured size is below the threshold).
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.columns import EMPTY_DATE, blank_if_null, is_blank

REPORT_LANG = "TR"
INVOICE = "Invoi"

ADDRESS_COLUMNS = [
    ("address_type_code", "AddressTypeCode"), ("address_type_description", "AddressTypeDescription"),
    ("address", "Address"), ("zip_code", "ZipCode"), ("district_code", "DistrictCode"),
    ("district_description", "DistrictDescription"), ("city_code", "CityCode"),
    ("city_description", "CityDescription"), ("state_code", "StateCode"),
    ("state_description", "StateDescription"), ("country_code", "CountryCode"),
    ("country_description", "CountryDescription"), ("tax_office_code", "TaxOfficeCode"),
    ("tax_office_description", "TaxOfficeDescription"), ("tax_number", "TaxNumber"),
]
ATTRIBUTE_COLUMNS = [(f"attribute0{i}", f"ATAtt0{i}") for i in range(1, 6)]

PROFILE_COLUMNS = (
    ["CustomerDescription", "PaymentTerm", "AverageDay_Debit", "AverageDueDate_Debit",
     "SalesChannelCode", "SalespersonCode", "SalespersonFullName", "CustomerTypeCode",
     "CustomerTypeDescription"]
    + [name for _, name in ADDRESS_COLUMNS] + [name for _, name in ATTRIBUTE_COLUMNS])


def label_lookup(labels: DataFrame, kind: str, lang: str | None = REPORT_LANG,
                 code: str = "__code", description: str = "__label") -> DataFrame:
    """One label per code of one kind, in one language (any language when ``lang`` is None).

    Broadcast: the label list is a fixed, small table.
    """
    rows = labels.where(F.col("label_kind") == kind)
    if lang is not None:
        rows = rows.where(F.col("lang_code") == lang)
    out = rows.groupBy(F.col("code").alias(code)).agg(F.max("description").alias(description))
    return F.broadcast(out)


def latest_salesperson(assignments: DataFrame, labels: DataFrame) -> DataFrame:
    """Current representative per account: the labelled assignment with the latest start date.

    Unlabelled representatives drop out before ranking; null start dates rank last and equal dates
    go to the greater representative ID. The ranking window sees one account's assignment history.
    """
    names = label_lookup(labels, "salesperson", lang=None)
    candidates = assignments.join(names, F.col("representative_id") == F.col("__code"))
    w = Window.partitionBy("account_type_code", "account_id").orderBy(
        F.col("start_date").desc_nulls_last(), F.col("representative_id").desc())
    return (candidates.withColumn("__rank", F.row_number().over(w))
            .where(F.col("__rank") == 1)
            .select("account_type_code", "account_id", "representative_id",
                    F.col("__label").alias("full_name")))


def account_profile(master: DataFrame, descriptions: DataFrame, addresses: DataFrame,
                    defaults: DataFrame, attributes: DataFrame, assignments: DataFrame,
                    labels: DataFrame, lang: str = REPORT_LANG,
                    columns: Collection[str] = PROFILE_COLUMNS) -> DataFrame:
    """One row of report owner columns per account master row.

    Each lookup is joined only if one of the wanted ``columns`` comes from it: the planner cannot
    know that a left join on a unique key changes nothing, so it would keep an unused one.
    """
    key = ["account_type_code", "account_id"]
    found: dict[str, Column] = {
        "PaymentTerm": F.col("payment_term"),
        "AverageDay_Debit": F.coalesce(F.col("avg_days_debit"), F.lit(0)),
        "AverageDueDate_Debit": F.coalesce(F.col("avg_due_date_debit"), F.lit(EMPTY_DATE)),
        "SalesChannelCode": F.col("sales_channel_code"),
        "CustomerTypeCode": F.col("customer_type_code")}

    def lookup(rows: DataFrame, joined: DataFrame, on, more: dict[str, Column]) -> DataFrame:
        if not more.keys() & set(columns):
            return rows
        found.update(more)
        return rows.join(joined, on, "left")

    rows = lookup(master, descriptions.where(F.col("lang_code") == lang)
                  .select(*key, F.col("account_name").alias("__name")), key,
                  {"CustomerDescription": blank_if_null("__name")})
    rows = lookup(rows, label_lookup(labels, "customer_type", lang),
                  F.col("customer_type_code").cast("string") == F.col("__code"),
                  {"CustomerTypeDescription": blank_if_null("__label")})
    rows = lookup(rows, latest_salesperson(assignments, labels).withColumnsRenamed(
        {"representative_id": "__rep", "full_name": "__rep_name"}), key,
        {"SalespersonCode": blank_if_null("__rep"), "SalespersonFullName": blank_if_null("__rep_name")})
    rows = lookup(rows, defaults.select(*key, "address_link_id").join(addresses, "address_link_id")
                  .select(*key, *[F.col(c).alias(f"__{c}") for c, _ in ADDRESS_COLUMNS]), key,
                  {name: blank_if_null(f"__{c}") for c, name in ADDRESS_COLUMNS})
    rows = lookup(rows, attributes.select(*key, *[F.col(c).alias(f"__{c}") for c, _ in ATTRIBUTE_COLUMNS]),
                  key, {name: F.col(f"__{c}") for c, name in ATTRIBUTE_COLUMNS})
    return rows.select(*key, *[found[name].alias(name) for name in PROFILE_COLUMNS if name in columns])


def with_source(docs: DataFrame, labels: DataFrame, lang: str = REPORT_LANG) -> DataFrame:
    """Add ``ApplicationDescription``, the label of the application a document comes from."""
    sources = label_lookup(labels, "source", lang, "__scode", "__slabel")
    return (docs.join(sources, F.rtrim("application_code") == F.col("__scode"), "left")
            .withColumn("ApplicationDescription", blank_if_null("__slabel"))
            .drop("__scode", "__slabel"))


def with_descriptions(docs: DataFrame, headers: DataFrame, labels: DataFrame,
                      lang: str = REPORT_LANG) -> DataFrame:
    """Add the report's ``Description`` and ``ApplicationDescription`` to document rows.

    Description = process label + separator + debit reason label + separator + line text. The
    process label comes through the invoice header only for invoices; the first separator is left
    out for non-invoice sources and for a blank debit reason, the second for blank line text, and
    null line text makes the whole description null.
    """
    process = label_lookup(labels, "process", lang, "__pcode", "__plabel")
    reasons = label_lookup(labels, "debit_reason", lang, "__rcode", "__rlabel")
    heads = headers.select(F.col("invoice_header_id").alias("__hid"),
                           F.col("process_code").alias("__hproc"))
    app = F.rtrim("application_code")
    reason = F.col("debit_reason_code")
    line = F.col("line_description")
    joined = (docs
              .join(heads, (F.col("application_id") == F.col("__hid")) & (app == INVOICE), "left")
              .join(process, F.col("__hproc") == F.col("__pcode"), "left")
              .join(reasons, reason == F.col("__rcode"), "left"))
    first_sep = F.when((app.isNotNull() & (app != INVOICE)) | (reason.isNotNull() & is_blank(reason)),
                       F.lit("")).otherwise(F.lit(" - "))
    second_sep = F.when(is_blank(line), F.lit("")).otherwise(F.lit(" - "))
    description = F.when(line.isNotNull(), F.concat(
        blank_if_null(F.when(app == INVOICE, F.col("__plabel"))), first_sep,
        blank_if_null("__rlabel"), second_sep, line))
    return with_source(joined.withColumn("Description", description), labels, lang).drop(
        "__hid", "__hproc", "__pcode", "__plabel", "__rcode", "__rlabel")
