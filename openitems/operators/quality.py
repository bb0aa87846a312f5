"""Audits of the ERP extracts: keys, references and declared text limits.

The report assumes every lookup key is unique and every reference resolves; the extracts promise
neither. Each audit is one aggregation over a whole table: keys are counted with partial
aggregation first, and only the keys that fail are looked at row by row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import key_text
from ..sources.schema import KEYS, NULLABLE_KEY_PARTS, SCHEMAS, text_limit
from .fifo import null_safe_join


def _key_part(df: DataFrame, c: str) -> Column:
    """A key part as compared: strings with trailing spaces removed."""
    return F.rtrim(F.col(c)) if isinstance(df.schema[c].dataType, T.StringType) else F.col(c)


def primary_key_violations(df: DataFrame, table: str,
                           key: Sequence[str] | None = None) -> DataFrame:
    """Key values of one table that have a null part or occur in more than one row.

    ``rows`` counts the rows carrying the value, ``versions`` how many distinct rows they are
    (1 means exact repeats only).
    """
    key = list(key or KEYS[table])
    nullable = set(NULLABLE_KEY_PARTS.get(table, ()))
    parts = [_key_part(df, c).alias(f"__k{i}") for i, c in enumerate(key)]
    kcols = [f"__k{i}" for i in range(len(key))]
    null_cond = [F.col(f"__k{i}").isNull() for i, c in enumerate(key) if c not in nullable]
    has_null = reduce(lambda a, b: a | b, null_cond) if null_cond else F.lit(False)
    keyed = df.select(*parts, *[F.col(c) for c in df.columns])
    counts = (keyed.groupBy(*kcols).agg(F.count(F.lit(1)).alias("rows"))
              .where((F.col("rows") > 1) | has_null))
    # Only failing keys are examined row by row; the copies of a row are counted once.
    failing = null_safe_join(keyed, counts.select(*kcols), kcols, "left_semi")
    versions = (failing.groupBy(*kcols, *df.columns).count()
                .groupBy(*kcols).agg(F.count(F.lit(1)).alias("versions")))
    out = null_safe_join(counts, versions, kcols)
    return out.select(
        F.lit(table).alias("table_name"),
        key_text(*kcols).alias("key_text"),
        F.when(has_null, F.lit("null_key")).otherwise(F.lit("repeated_key")).alias("reason"),
        F.col("rows"), F.col("versions"))


class KeyViolation(ValueError):
    """A table's key has a null part or is shared by different rows."""


def require_keys(tables: dict[str, DataFrame]) -> None:
    """Raise ``KeyViolation``, naming table and key, unless every table's declared key is sound.

    Exact repeats of a row do no harm. Rows are compared by their hashes in one aggregation per table,
    all in one job, so not even wide tables are shuffled as a whole.
    """
    found = []
    for name, df in tables.items():
        parts = [_key_part(df, c).alias(f"__k{i}") for i, c in enumerate(KEYS[name])]
        kcols = [f"__k{i}" for i in range(len(parts))]
        # Hashing skips nulls, so whether a column is null is hashed as well.
        whole = [*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns]]
        null = reduce(lambda a, b: a | b, [
            F.col(k).isNull() for k, c in zip(kcols, KEYS[name])
            if c not in NULLABLE_KEY_PARTS.get(name, ())])
        keyed = df.select(*parts, F.xxhash64(*whole).alias("__h"), F.hash(*whole).alias("__g"))
        found.append(keyed.groupBy(*kcols).agg(
            ((F.min("__h") != F.max("__h")) | (F.min("__g") != F.max("__g"))).alias("__differ"))
            .where(null | F.col("__differ"))
            .select(F.lit(name).alias("table_name"), key_text(*kcols).alias("key_text")))
    bad = reduce(DataFrame.unionByName, found).limit(5).collect()
    if bad:
        raise KeyViolation("null or repeated keys: " + "; ".join(
            f"{r.table_name} ({', '.join(KEYS[r.table_name])}) = {r.key_text}" for r in bad))


@dataclass(frozen=True)
class Reference:
    """A declared reference from child columns to a parent key."""

    child: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    label_kind: str | None = None  # parent is code_labels codes of this kind, any language

    @property
    def name(self) -> str:
        return f"{self.child}.{','.join(self.columns)}"


ACCOUNT = ("account_type_code", "account_id")
REFERENCES: tuple[Reference, ...] = (
    *[Reference(child, ACCOUNT, "account_master", ACCOUNT)
      for child in ("account_descriptions", "account_defaults", "account_attributes",
                    "salesperson_assignments", "account_transactions", "general_ledger",
                    "payments")],
    Reference("account_master", ("customer_type_code",), "code_labels", ("code",),
              "customer_type"),
    Reference("account_defaults", ("address_link_id",), "account_addresses",
              ("address_link_id",)),
    Reference("salesperson_assignments", ("representative_id",), "code_labels", ("code",),
              "salesperson"),
    Reference("invoice_headers", ("process_code",), "code_labels", ("code",), "process"),
    Reference("account_transactions", ("application_id",), "invoice_headers",
              ("invoice_header_id",)),
    Reference("account_transactions", ("application_code",), "code_labels", ("code",), "source"),
    Reference("account_transactions", ("debit_reason_code",), "code_labels", ("code",),
              "debit_reason"),
)


def foreign_key_violations(child: DataFrame, parent: DataFrame, ref: Reference) -> DataFrame:
    """Child key values with no parent, and how many distinct child rows carry each.

    ``child`` is a de-duplicated, conformed table, of which only the reference is read; ``parent`` is
    conformed and may hold repeats. A reference with any null part passes; codes compare as text (numbers
    written in decimal digits). Rows are counted per key before parents are looked up, so a key that most
    rows carry is one row there.
    """
    ccols = [F.rtrim(F.col(c).cast("string")) if ref.label_kind else F.col(c) for c in ref.columns]
    keys = child.select(*[c.alias(f"__c{i}") for i, c in enumerate(ccols)])
    kcols = [f"__c{i}" for i in range(len(ccols))]
    keys = keys.dropna(subset=kcols)
    pkeys = parent
    if ref.label_kind:
        pkeys = pkeys.where(F.col("label_kind") == ref.label_kind)
    pkeys = pkeys.select(*[F.col(c).alias(f"__p{i}") for i, c in enumerate(ref.parent_columns)])
    pkeys = pkeys.distinct()
    cond = [F.col(f"__c{i}") == F.col(f"__p{i}") for i in range(len(kcols))]
    counts = keys.groupBy(*kcols).agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(pkeys, cond, "left_anti").select(
        F.lit(ref.name).alias("fk_name"), key_text(*kcols).alias("key_text"), "rows")


def column_violations(df: DataFrame, table: str) -> DataFrame:
    """String columns of one table holding values longer than the declared limit.

    One pass computes, for every string column at once, how many rows exceed the limit and the
    longest value; the wide result is then unpivoted to one row per failing column.
    """
    strings = [f.name for f in SCHEMAS[table].fields if isinstance(f.dataType, T.StringType)]
    if not strings:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, limit int, over_length_rows bigint, "
                "max_length int")
    aggs = []
    for c in strings:
        length = F.length(F.col(c))
        aggs.append(F.count(F.when(length > text_limit(table, c), 1)).alias(f"{c}__n"))
        aggs.append(F.max(length).alias(f"{c}__max"))
    wide = df.agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(text_limit(table, c)).alias("limit"),
                 F.col(f"{c}__n").alias("over_length_rows"),
                 F.col(f"{c}__max").cast("int").alias("max_length"))
        for c in strings])).alias("__v")).select("__v.*")
    return long.where(F.col("over_length_rows") > 0).select(
        F.lit(table).alias("table_name"), "column_name", "limit", "over_length_rows",
        "max_length")
