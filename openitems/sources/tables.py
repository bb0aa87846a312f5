"""Reading the ERP extracts.

``ErpTables`` reads each extract with its declared schema and offers three views of it:

* ``raw(name)`` — the rows exactly as stored;
* ``conformed(name)`` — identifier and code columns with trailing spaces removed, so that joins and
  groupings compare codes the way the ERP does (trailing spaces ignored, case kept);
* ``clean(name)`` — conformed rows with exact repeats dropped.

Exact repeats are dropped with a hash aggregation over whole rows (``distinct``), which is exactly
"distinct rows" whatever the data promises, and keeps every aggregation hash-based: de-duplicating
on an ID alone would carry the other columns as ``first()`` values, which Spark can only aggregate
by sorting.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schema import CODE_COLUMNS, SCHEMAS

# Tables in which rows with the same ID are copies of one row.
ROW_IDS = {"account_transactions": "transaction_id", "general_ledger": "ledger_id"}


def table_path(location: str, name: str) -> str:
    """Path of one extract under a data location."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one extract with its declared schema; nothing is inferred."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))


def conform_types(df: DataFrame, name: str) -> DataFrame:
    """The declared columns of one table, in order and with their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Remove trailing spaces from the code columns of one table, keeping every other value."""
    codes = set(CODE_COLUMNS.get(name, ()))
    return df.select(*[F.rtrim(F.col(c)).alias(c) if c in codes else F.col(c) for c in df.columns])


def drop_repeats(df: DataFrame, name: str) -> DataFrame:
    """Drop exactly repeated rows of a table."""
    return df.distinct()


class ErpTables:
    """Lazy access to the twelve ERP tables under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._cache: dict[tuple[str, str], DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        key = ("raw", name)
        if key not in self._cache:
            self._cache[key] = read_table(self.spark, self.location, name)
        return self._cache[key]

    def replacing(self, name: str, rows: DataFrame) -> ErpTables:
        """The same tables with ``rows`` in place of one of them."""
        other = type(self)(self.spark, self.location)
        other._cache["raw", name] = conform_types(rows, name)
        return other

    def conformed(self, name: str) -> DataFrame:
        key = ("conformed", name)
        if key not in self._cache:
            self._cache[key] = conform(self.raw(name), name)
        return self._cache[key]

    def clean(self, name: str) -> DataFrame:
        key = ("clean", name)
        if key not in self._cache:
            self._cache[key] = drop_repeats(self.conformed(name), name)
        return self._cache[key]

    def narrow(self, name: str, *columns: str) -> DataFrame:
        """Clean rows with the table's ID and the given columns only, so no other is ever read.

        Rows that share the ID are copies, hence the narrow rows repeat exactly where whole rows do.
        """
        return drop_repeats(conform(self.raw(name).select(ROW_IDS[name], *columns), name), name)

    # Short names for the tables most queries read.
    @cached_property
    def documents(self) -> DataFrame:
        return self.clean("account_transactions")

    @cached_property
    def ledger(self) -> DataFrame:
        return self.clean("general_ledger")

    @cached_property
    def postings(self) -> DataFrame:
        """The ledger without its entry times, which few jobs need."""
        return self.narrow("general_ledger", "account_type_code", "account_id", "amount_debit",
                           "amount_credit", "posting_date")

    @cached_property
    def payments(self) -> DataFrame:
        return self.clean("payments")

    @cached_property
    def headers(self) -> DataFrame:
        return self.clean("invoice_headers")

    @cached_property
    def master(self) -> DataFrame:
        return self.clean("account_master")

    @cached_property
    def relations(self) -> DataFrame:
        return self.clean("account_relations")

    @cached_property
    def labels(self) -> DataFrame:
        return self.clean("code_labels")

    @cached_property
    def assignments(self) -> DataFrame:
        return self.clean("salesperson_assignments")

    @cached_property
    def descriptions(self) -> DataFrame:
        return self.clean("account_descriptions")

    @cached_property
    def addresses(self) -> DataFrame:
        return self.clean("account_addresses")

    @cached_property
    def defaults(self) -> DataFrame:
        return self.clean("account_defaults")

    @cached_property
    def attributes(self) -> DataFrame:
        return self.clean("account_attributes")


class CatalogTables(ErpTables):
    """The same tables read by name from a schema of the session's catalog."""

    def raw(self, name: str) -> DataFrame:
        key = ("raw", name)
        if key not in self._cache:
            self._cache[key] = conform_types(self.spark.table(f"{self.location}.{name}"), name)
        return self._cache[key]


def catalog_tables(spark: SparkSession, schema: str) -> ErpTables:
    """Open the ERP tables that the catalog knows as ``schema.<name>``."""
    return CatalogTables(spark, schema)


def load_tables(spark: SparkSession, location: str) -> ErpTables:
    """Open the ERP tables stored under ``location`` (one ``<name>.parquet`` per table)."""
    return ErpTables(spark, location)
