"""Writing curated tables: the ERP extracts cleaned of exact repeats, with key violations set aside.

Every write replaces its target completely (``overwrite``), so a rerun after a stop rewrites each
table instead of appending to a half-written one.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import shared_dir
from .schema import KEYS, NULLABLE_KEY_PARTS, SCHEMAS, TABLES
from .tables import read_table


def run_folder(spark: SparkSession, job: str, location: str) -> str:
    """A folder in the shared work area for one job over one data location."""
    digest = hashlib.sha1(location.encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/{job}/{digest}"


def key_violations(df: DataFrame, table: str) -> DataFrame:
    """Rows whose declared key has a null part or is shared with another row.

    Keys are counted with one aggregation and joined back, so a key repeated a million times costs
    one pre-aggregated row per map task rather than one huge window partition.
    """
    key = KEYS[table]
    nullable = set(NULLABLE_KEY_PARTS.get(table, ()))
    parts = {c: (F.rtrim(F.col(c)) if isinstance(SCHEMAS[table][c].dataType, T.StringType)
                 else F.col(c)) for c in key}
    keyed = df.select("*", *[parts[c].alias(f"__k{i}") for i, c in enumerate(key)])
    kcols = [f"__k{i}" for i in range(len(key))]
    counts = keyed.groupBy(*kcols).agg(F.count(F.lit(1)).alias("__n"))
    renamed = counts.select(*[F.col(c).alias(f"__c{c}") for c in kcols], "__n")
    cond = reduce(lambda a, b: a & b, [keyed[c].eqNullSafe(renamed[f"__c{c}"]) for c in kcols])
    nulls = [F.col(f"__k{i}").isNull() for i, c in enumerate(key) if c not in nullable]
    bad = (F.col("__n") > 1)
    for n in nulls:
        bad = bad | n
    return keyed.join(renamed, cond).where(bad).select(*df.columns)


def write_curated(spark: SparkSession, location: str, target: str) -> None:
    """Read every extract with its declared schema; write it without exact repeats to
    ``target/<table>`` and its key-violating rows to ``target/quarantine/<table>``."""
    for name in TABLES:
        rows = read_table(spark, location, name).distinct()
        rows.write.mode("overwrite").parquet(f"{target}/{name}")
        written = spark.read.schema(SCHEMAS[name]).parquet(f"{target}/{name}")
        key_violations(written, name).write.mode("overwrite").parquet(
            f"{target}/quarantine/{name}")


def curated_summary(spark: SparkSession, location: str, target: str) -> DataFrame:
    """Rows read, written, dropped as repeats and quarantined, per table."""
    frames = []
    for name in TABLES:
        def count(path: str, column: str) -> DataFrame:
            return (spark.read.schema(SCHEMAS[name]).parquet(path)
                    .agg(F.count(F.lit(1)).alias(column))
                    .withColumn("table_name", F.lit(name)))

        read = count(f"{location.rstrip('/')}/{name}.parquet", "rows_read")
        written = count(f"{target}/{name}", "rows_written")
        bad = count(f"{target}/quarantine/{name}", "key_violation_rows")
        frames.append(read.join(written, "table_name").join(bad, "table_name"))
    out = reduce(lambda a, b: a.unionByName(b), frames)
    return out.select("table_name", "rows_read", "rows_written",
                      (F.col("rows_read") - F.col("rows_written")).alias("repeats_dropped"),
                      "key_violation_rows")


def load_erp_tables(spark: SparkSession, location: str) -> DataFrame:
    """Load the twelve extracts into curated tables in the shared work area, and report counts."""
    target = run_folder(spark, "curated", location)
    write_curated(spark, location, target)
    return curated_summary(spark, location, target)


def _load_sql(name: str) -> str:
    key = KEYS[name]
    parts = ", ".join(f"rtrim(CAST({c} AS VARCHAR), ' ') AS __k{i}" for i, c in enumerate(key))
    kcols = ", ".join(f"__k{i}" for i in range(len(key)))
    nulls = " OR ".join(f"__k{i} IS NULL" for i, c in enumerate(key)
                        if c not in NULLABLE_KEY_PARTS.get(name, ()))
    return f"""
SELECT '{name}' AS table_name,
       (SELECT count(*) FROM {name}) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS rows_written,
       (SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name}))
         AS repeats_dropped,
       (SELECT coalesce(sum(n), 0) FROM (
          SELECT count(*) AS n, bool_or({nulls}) AS has_null
          FROM (SELECT {parts} FROM (SELECT DISTINCT * FROM {name}))
          GROUP BY {kcols}) WHERE n > 1 OR has_null) AS key_violation_rows"""


LOAD_ERP_TABLES_SQL = "\nUNION ALL\n".join(_load_sql(name) for name in TABLES)
