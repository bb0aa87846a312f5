"""Data-quality audits: what in the extracts keeps the report from being right or complete."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import is_blank
from ..operators import quality
from ..operators.enrich import INVOICE, label_lookup, latest_salesperson
from ..sources.schema import CUSTOMER, KEYS, TABLES, VENDOR
from ..sources.tables import ROW_IDS, drop_repeats, load_tables
from .core import consolidated_of
from .profiles import LOOKUPS_SQL
from .sql_common import BALANCES_SQL, CLEAN_TABLES_SQL, CONSOLIDATED_SQL, with_ctes


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_violations(spark: SparkSession, location: str) -> DataFrame:
    """Declared keys that are null or repeated in the raw extracts."""
    t = load_tables(spark, location)
    return _union([quality.primary_key_violations(t.raw(name), name) for name in TABLES])


def foreign_key_violations(spark: SparkSession, location: str) -> DataFrame:
    """Child key values whose declared reference finds no parent."""
    t = load_tables(spark, location)

    def child(r: quality.Reference) -> DataFrame:
        return t.narrow(r.child, *r.columns) if r.child in ROW_IDS else t.clean(r.child)

    return _union([quality.foreign_key_violations(child(r), t.conformed(r.parent), r)
                   for r in quality.REFERENCES])


def column_violations(spark: SparkSession, location: str) -> DataFrame:
    """Text values longer than their declared limits, per table and column."""
    t = load_tables(spark, location)
    return _union([quality.column_violations(drop_repeats(t.raw(name), name), name)
                   for name in TABLES])


def orphan_documents(spark: SparkSession, location: str) -> DataFrame:
    """Documents the report can never show, with the first reason that applies."""
    t = load_tables(spark, location)
    docs = t.documents.select("transaction_id", "account_type_code", "account_id",
                              "current_balance")
    present = consolidated_of(t, docs=docs).select(
        F.col("transaction_id").alias("__present")).distinct()
    masters = t.master.select(F.col("account_type_code").alias("__mt"),
                              F.col("account_id").alias("__mid")).distinct()
    joined = (docs.join(present, F.col("transaction_id") == F.col("__present"), "left")
              .join(masters, (F.col("account_type_code") == F.col("__mt"))
                    & (F.col("account_id") == F.col("__mid")), "left"))
    absent = F.col("__present").isNull()
    reason = (F.when(F.col("account_id").isNull(), F.lit("null_account"))
              .when(is_blank("account_id"), F.lit("blank_account"))
              .when(F.col("account_type_code").isNull(), F.lit("null_type"))
              .when(F.col("__mid").isNull(), F.lit("no_master"))
              .when(absent, F.lit("unlinked"))
              .otherwise(F.lit("null_amount")))
    return (joined.where(absent | F.col("current_balance").isNull())
            .select("transaction_id", "account_type_code", "account_id", reason.alias("reason")))


def duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Suspected double postings: different documents equal on account, date, reference, amount."""
    key = ["account_type_code", "account_id", "transaction_date", "reference_number",
           "current_balance"]
    docs = load_tables(spark, location).documents.select("transaction_id", *key).dropna(subset=key)
    groups = docs.groupBy(*key).agg(F.count(F.lit(1)).cast("int").alias("documents"),
                                    F.sort_array(F.collect_list("transaction_id"))
                                    .alias("transaction_ids"))
    return groups.where(F.col("documents") >= 2)


def amount_mismatch_documents(spark: SparkSession, location: str) -> DataFrame:
    """Documents whose aged amount disagrees with their own debit and credit amounts."""
    docs = load_tables(spark, location).documents
    own = F.coalesce(F.col("amount_debit"), F.lit(0)) - F.coalesce(F.col("amount_credit"), F.lit(0))
    cb = F.col("current_balance")
    wrong = (cb != own) | (cb.isNull() & (F.col("amount_debit").isNotNull()
                                          | F.col("amount_credit").isNotNull()))
    return docs.where(wrong).select("transaction_id", "amount_debit", "amount_credit",
                                    "current_balance",
                                    (cb - own).cast("decimal(38,2)").alias("difference"))


def late_entries(spark: SparkSession, location: str, threshold_days: int = 30) -> DataFrame:
    """Documents entered more than ``threshold_days`` after their document date."""
    docs = load_tables(spark, location).documents.where(F.col("transaction_date").isNotNull())
    lag = F.datediff(F.to_date("entered_at"), F.col("transaction_date"))
    return (docs.withColumn("lag_days", lag).where(F.col("lag_days") > threshold_days)
            .select("transaction_id", "account_id", "transaction_date", "entered_at", "lag_days"))


# Checked columns and the code set each is checked against: a label kind, or the label languages.
WHITESPACE_CHECKS = (
    ("account_transactions", "application_code", "source"),
    ("account_transactions", "debit_reason_code", "debit_reason"),
    ("invoice_headers", "process_code", "process"),
    ("salesperson_assignments", "representative_id", "salesperson"),
    ("account_descriptions", "lang_code", None),
)


def code_whitespace_audit(spark: SparkSession, location: str) -> DataFrame:
    """Code values that differ from a known code only by letter case or surrounding white space."""
    t = load_tables(spark, location)
    labels = t.raw("code_labels")
    frames = []
    for table, column, kind in WHITESPACE_CHECKS:
        if kind is None:
            codes = labels.where(F.col("lang_code").isNotNull()).select(F.col("lang_code").alias("__code"))
        else:
            codes = labels.where(F.col("label_kind") == kind).select(F.col("code").alias("__code"))
        codes = codes.distinct()
        exact = codes.select(F.col("__code").alias("__exact"))
        folded = F.broadcast(codes.select(F.upper("__code").alias("__fold"), "__code"))
        rows = drop_repeats(t.raw(table), table).select(F.col(column).alias("value"))
        values = (rows.where(F.col("value").isNotNull())
                  .groupBy("value").agg(F.count(F.lit(1)).alias("rows")))
        hits = (values.join(F.broadcast(exact), F.col("value") == F.col("__exact"), "left_anti")
                .join(folded, F.upper(F.regexp_replace("value", r"^\s+|\s+$", ""))
                      == F.col("__fold"))
                .groupBy("value", "rows").agg(F.min("__code").alias("canonical")))
        frames.append(hits.select(F.lit(table).alias("table_name"),
                                  F.lit(column).alias("column_name"),
                                  "value", "canonical", "rows"))
    return _union(frames)


def missing_master_data(spark: SparkSession, location: str) -> DataFrame:
    """Accounts whose master data leaves report columns blank."""
    t = load_tables(spark, location)
    key = ["account_type_code", "account_id"]

    def having(df: DataFrame, flag: str) -> DataFrame:
        return df.select(*key).distinct().withColumn(flag, F.lit(True))

    named = having(t.descriptions.where((F.col("lang_code") == "TR")
                                        & (F.trim(F.col("account_name")) != "")), "__named")
    addressed = having(t.defaults.join(t.addresses.select("address_link_id"), "address_link_id"),
                       "__addr")
    repped = having(latest_salesperson(t.assignments, t.labels), "__rep")
    attributed = having(t.attributes, "__attr")
    joined = (t.master.select(*key, "payment_term")
              .join(named, key, "left").join(addressed, key, "left")
              .join(repped, key, "left").join(attributed, key, "left"))
    flags = {"no_tr_name": F.col("__named").isNull(), "no_address": F.col("__addr").isNull(),
             "no_salesperson": F.col("__rep").isNull(),
             "no_attributes": F.col("__attr").isNull(),
             "no_payment_term": F.col("payment_term").isNull()}
    any_missing = reduce(lambda a, b: a | b, flags.values())
    return joined.where(any_missing).select(*key, *[v.alias(k) for k, v in flags.items()])


def dangling_vendor_links(spark: SparkSession, location: str) -> DataFrame:
    """Vendor-to-customer links that cannot work."""
    t = load_tables(spark, location)
    vendors = (t.master.where(F.col("account_type_code") == VENDOR)
               .select(F.col("account_id").alias("__v")).distinct().withColumn("__vok", F.lit(True)))
    customers = (t.master.where(F.col("account_type_code") == CUSTOMER)
                 .select(F.col("account_id").alias("__c")).distinct()
                 .withColumn("__cok", F.lit(True)))
    joined = (t.relations.join(vendors, F.col("vendor_code") == F.col("__v"), "left")
              .join(customers, F.col("account_id") == F.col("__c"), "left"))
    flags = {"vendor_missing": F.col("__vok").isNull(), "customer_missing": F.col("__cok").isNull(),
             "wrong_type": F.coalesce(F.col("vendor_type_code") != VENDOR, F.lit(True))}
    any_flag = reduce(lambda a, b: a | b, flags.values())
    return joined.where(any_flag).select("vendor_type_code", "vendor_code", "account_id",
                                         *[v.alias(k) for k, v in flags.items()])


def assignment_ties(spark: SparkSession, location: str) -> DataFrame:
    """Accounts whose latest labelled assignments share one start date."""
    t = load_tables(spark, location)
    names = label_lookup(t.labels, "salesperson", lang=None)
    key = ["account_type_code", "account_id"]
    cands = (t.assignments.where(F.col("start_date").isNotNull())
             .join(names, F.col("representative_id") == F.col("__code"), "left_semi"))
    latest = cands.groupBy(*key).agg(F.max("start_date").alias("start_date"))
    tied = (cands.join(latest, [*key, "start_date"])
            .groupBy(*key, "start_date")
            .agg(F.sort_array(F.collect_set("representative_id")).alias("representatives")))
    return (tied.where(F.size("representatives") >= 2)
            .withColumn("chosen", F.array_max("representatives")))


def invoice_header_mismatches(spark: SparkSession, location: str) -> DataFrame:
    """Invoice documents whose header disagrees on date or carries an unlabelled process code."""
    t = load_tables(spark, location)
    known = (t.labels.where(F.col("label_kind") == "process")
             .select(F.col("code").alias("__known")).distinct().withColumn("__ok", F.lit(True)))
    heads = t.headers.select("invoice_header_id", "process_code", "invoice_date")
    docs = (t.documents.where(F.rtrim("application_code") == INVOICE)
            .select("transaction_id", "application_id", "transaction_date"))
    joined = (docs.join(heads, F.col("application_id") == F.col("invoice_header_id"))
              .join(F.broadcast(known), F.col("process_code") == F.col("__known"), "left"))
    unknown = F.col("process_code").isNull() | F.col("__ok").isNull()
    date_gap = F.datediff(F.col("transaction_date"), F.col("invoice_date"))
    differ = F.coalesce(date_gap != 0, F.lit(False))
    return joined.where(differ | unknown).select(
        "transaction_id", "invoice_header_id", "process_code", date_gap.alias("date_gap_days"),
        unknown.alias("unknown_process"))


def _pk_sql(name: str) -> str:
    parts = KEYS[name]
    text = " || '|' || ".join(f"coalesce(rtrim(CAST({c} AS VARCHAR), ' '), 'NULL')" for c in parts)
    nulls = " OR ".join(f"{c} IS NULL" for c in parts
                        if not (name == "code_labels" and c == "lang_code"))
    return f"""
SELECT '{name}' AS table_name, key_text,
       CASE WHEN bool_or(has_null) THEN 'null_key' ELSE 'repeated_key' END AS reason,
       sum(n) AS rows, count(*) AS versions
FROM (SELECT *, count(*) AS n
      FROM (SELECT *, {text} AS key_text, ({nulls}) AS has_null FROM {name})
      GROUP BY ALL)
GROUP BY key_text
HAVING sum(n) > 1 OR bool_or(has_null)"""


PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(_pk_sql(name) for name in TABLES)


def _fk_sql(ref: quality.Reference) -> str:
    child_key = {"account_transactions": "docs", "general_ledger": "ledger", "payments": "pays",
                 "invoice_headers": "heads", "account_master": "master",
                 "account_descriptions": "descr", "account_addresses": "addr",
                 "account_defaults": "defs", "account_attributes": "attrs",
                 "salesperson_assignments": "assign", "code_labels": "labels"}
    child = child_key[ref.child]
    cols = [f"CAST({c} AS VARCHAR)" if ref.label_kind else c for c in ref.columns]
    text = " || '|' || ".join(f"rtrim(CAST({c} AS VARCHAR), ' ')" for c in ref.columns)
    if ref.label_kind:
        parent = f"(SELECT code AS p0 FROM labels WHERE label_kind = '{ref.label_kind}')"
    else:
        pc = ", ".join(f"{c} AS p{i}" for i, c in enumerate(ref.parent_columns))
        parent = f"(SELECT {pc} FROM {child_key[ref.parent]})"
    match = " AND ".join(f"p.p{i} = {c}" for i, c in enumerate(cols))
    notnull = " AND ".join(f"{c} IS NOT NULL" for c in ref.columns)
    return f"""
SELECT '{ref.name}' AS fk_name, {text} AS key_text, count(*) AS rows
FROM {child} c
WHERE {notnull} AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE {match})
GROUP BY 2"""


FOREIGN_KEY_VIOLATIONS_SQL = (with_ctes(CLEAN_TABLES_SQL)
                              + "\nUNION ALL\n".join(_fk_sql(r) for r in quality.REFERENCES))


def _column_sql(name: str) -> str:
    from ..sources.schema import SCHEMAS, text_limit
    from pyspark.sql import types as T

    parts = []
    for f in SCHEMAS[name].fields:
        if isinstance(f.dataType, T.StringType):
            lim = text_limit(name, f.name)
            parts.append(f"""
SELECT '{name}' AS table_name, '{f.name}' AS column_name, {lim} AS "limit",
       count(*) AS over_length_rows, CAST(max(length({f.name})) AS INTEGER) AS max_length
FROM (SELECT DISTINCT * FROM {name}) WHERE length({f.name}) > {lim} HAVING count(*) > 0""")
    return "\nUNION ALL\n".join(parts)


COLUMN_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    q for q in (_column_sql(name) for name in TABLES) if q)

_CONSOLIDATED = with_ctes(CLEAN_TABLES_SQL, BALANCES_SQL, CONSOLIDATED_SQL)

ORPHAN_DOCUMENTS_SQL = _CONSOLIDATED + """
SELECT d.transaction_id, d.account_type_code, d.account_id,
       CASE WHEN d.account_id IS NULL THEN 'null_account'
            WHEN rtrim(d.account_id, ' ') = '' THEN 'blank_account'
            WHEN d.account_type_code IS NULL THEN 'null_type'
            WHEN NOT EXISTS (SELECT 1 FROM master m WHERE m.account_type_code = d.account_type_code
                                                      AND m.account_id = d.account_id)
                 THEN 'no_master'
            WHEN d.transaction_id NOT IN (SELECT transaction_id FROM cons) THEN 'unlinked'
            ELSE 'null_amount' END AS reason
FROM docs d
WHERE d.transaction_id NOT IN (SELECT transaction_id FROM cons) OR d.current_balance IS NULL"""

DUPLICATE_DOCUMENTS_SQL = with_ctes(CLEAN_TABLES_SQL) + """
SELECT account_type_code, account_id, transaction_date, reference_number, current_balance,
       CAST(count(*) AS INTEGER) AS documents, list_sort(list(transaction_id)) AS transaction_ids
FROM docs
WHERE account_type_code IS NOT NULL AND account_id IS NOT NULL AND transaction_date IS NOT NULL
  AND reference_number IS NOT NULL AND current_balance IS NOT NULL
GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 2"""

AMOUNT_MISMATCH_DOCUMENTS_SQL = with_ctes(CLEAN_TABLES_SQL) + """
SELECT transaction_id, amount_debit, amount_credit, current_balance,
       CAST(current_balance - (coalesce(amount_debit, 0) - coalesce(amount_credit, 0))
            AS DECIMAL(38,2)) AS difference
FROM docs
WHERE current_balance <> coalesce(amount_debit, 0) - coalesce(amount_credit, 0)
   OR (current_balance IS NULL AND (amount_debit IS NOT NULL OR amount_credit IS NOT NULL))"""

LATE_ENTRIES_SQL = with_ctes(CLEAN_TABLES_SQL) + """
SELECT transaction_id, account_id, transaction_date, entered_at,
       CAST(CAST(entered_at AS DATE) - transaction_date AS INTEGER) AS lag_days
FROM docs
WHERE transaction_date IS NOT NULL AND CAST(entered_at AS DATE) - transaction_date > 30"""


def _whitespace_sql(table: str, column: str, kind: str | None) -> str:
    codes = ("SELECT DISTINCT lang_code AS code FROM code_labels WHERE lang_code IS NOT NULL"
             if kind is None else
             f"SELECT DISTINCT code FROM code_labels WHERE label_kind = '{kind}'")
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, v.value, min(c.code) AS canonical,
       v.rows
FROM (SELECT {column} AS value, count(*) AS rows FROM (SELECT DISTINCT * FROM {table})
      WHERE {column} IS NOT NULL GROUP BY 1) v
JOIN ({codes}) c ON upper(regexp_replace(v.value, '^\\s+|\\s+$', '', 'g')) = upper(c.code)
WHERE v.value NOT IN ({codes})
GROUP BY v.value, v.rows"""


CODE_WHITESPACE_AUDIT_SQL = "\nUNION ALL\n".join(_whitespace_sql(*c) for c in WHITESPACE_CHECKS)

MISSING_MASTER_DATA_SQL = with_ctes(CLEAN_TABLES_SQL, LOOKUPS_SQL) + """,
flags AS (
  SELECT m.account_type_code, m.account_id,
    NOT EXISTS (SELECT 1 FROM descr d WHERE d.account_type_code = m.account_type_code
                AND d.account_id = m.account_id AND d.lang_code = 'TR'
                AND trim(d.account_name) <> '') AS no_tr_name,
    NOT EXISTS (SELECT 1 FROM defs d JOIN addr a ON a.address_link_id = d.address_link_id
                WHERE d.account_type_code = m.account_type_code
                  AND d.account_id = m.account_id) AS no_address,
    NOT EXISTS (SELECT 1 FROM latest l WHERE l.account_type_code = m.account_type_code
                AND l.account_id = m.account_id) AS no_salesperson,
    NOT EXISTS (SELECT 1 FROM attrs a WHERE a.account_type_code = m.account_type_code
                AND a.account_id = m.account_id) AS no_attributes,
    m.payment_term IS NULL AS no_payment_term
  FROM master m)
SELECT * FROM flags
WHERE no_tr_name OR no_address OR no_salesperson OR no_attributes OR no_payment_term"""

DANGLING_VENDOR_LINKS_SQL = with_ctes(CLEAN_TABLES_SQL) + """,
flags AS (
  SELECT r.vendor_type_code, r.vendor_code, r.account_id,
    NOT EXISTS (SELECT 1 FROM master m WHERE m.account_type_code = 1
                AND m.account_id = r.vendor_code) AS vendor_missing,
    NOT EXISTS (SELECT 1 FROM master m WHERE m.account_type_code = 3
                AND m.account_id = r.account_id) AS customer_missing,
    coalesce(r.vendor_type_code <> 1, true) AS wrong_type
  FROM rel r)
SELECT * FROM flags WHERE vendor_missing OR customer_missing OR wrong_type"""

ASSIGNMENT_TIES_SQL = with_ctes(CLEAN_TABLES_SQL) + """,
cands AS (
  SELECT * FROM assign WHERE start_date IS NOT NULL
    AND representative_id IN (SELECT code FROM labels WHERE label_kind = 'salesperson')),
latest AS (SELECT account_type_code, account_id, max(start_date) AS start_date
           FROM cands GROUP BY 1, 2)
SELECT c.account_type_code, c.account_id, c.start_date,
       list_sort(list(DISTINCT c.representative_id)) AS representatives,
       max(c.representative_id) AS chosen
FROM cands c JOIN latest l USING (account_type_code, account_id, start_date)
GROUP BY 1, 2, 3 HAVING count(DISTINCT c.representative_id) >= 2"""

INVOICE_HEADER_MISMATCHES_SQL = with_ctes(CLEAN_TABLES_SQL) + """
SELECT d.transaction_id, h.invoice_header_id, h.process_code,
       CAST(d.transaction_date - h.invoice_date AS INTEGER) AS date_gap_days,
       (h.process_code IS NULL OR h.process_code NOT IN
          (SELECT code FROM labels WHERE label_kind = 'process')) AS unknown_process
FROM docs d JOIN heads h ON h.invoice_header_id = d.application_id
WHERE d.application_code = 'Invoi'
  AND ((d.transaction_date IS NOT NULL AND h.invoice_date IS NOT NULL
        AND d.transaction_date <> h.invoice_date)
       OR h.process_code IS NULL
       OR h.process_code NOT IN (SELECT code FROM labels WHERE label_kind = 'process'))"""
