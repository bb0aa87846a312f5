"""The report for many report dates, written as one partition per date and resumable."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import days_overdue
from ..session import ensure_checkpoint_dir
from ..sources.curated import run_folder
from ..sources.tables import ErpTables, load_tables
from .asof import month_ends
from .report import report_ctes, report_rows

BY_DATE_COLUMNS = ["CustomerCode", "TransactionDate", "ReferenceNumber", "PaymentDueDate",
                   "DaysOverdue", "CurrentBalance", "TotalBalance", "RunningBalance",
                   "RemainingInvoiceBalance"]
DEFAULT_DATES = month_ends(2025)


def finished_dates(spark: SparkSession, target: str) -> set[dt.date]:
    """Report dates whose partition is already committed under ``target``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return set()
    done = set()
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("report_date="):
            done.add(dt.date.fromisoformat(name.split("=", 1)[1]))
    return done


def write_report_by_dates(t: ErpTables, target: str, dates: Sequence[dt.date]) -> None:
    """Write the report rows for every date not yet present under ``target``.

    The report date filters nothing, so the rows are computed once, checkpointed, and fanned out
    over the missing dates in one job. Dynamic partition overwrite commits each date's partition
    as a whole when the job commits: a partition is complete or absent, and a rerun only writes
    the dates that are still missing.
    """
    spark = t.spark
    missing = sorted(set(dates) - finished_dates(spark, target))
    if not missing:
        return
    ensure_checkpoint_dir(spark)
    base = report_rows(t, columns=BY_DATE_COLUMNS).select(*BY_DATE_COLUMNS).drop("DaysOverdue").checkpoint()
    spread = (base.withColumn("report_date", F.explode(F.array(*[F.lit(d) for d in missing])))
              .withColumn("DaysOverdue", days_overdue("PaymentDueDate", F.col("report_date"))))
    (spread.select("report_date", *BY_DATE_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("report_date").parquet(target))


def read_report_by_dates(spark: SparkSession, target: str,
                         dates: Sequence[dt.date]) -> DataFrame:
    schema = T.StructType([
        T.StructField("CustomerCode", T.StringType()), T.StructField("TransactionDate", T.DateType()),
        T.StructField("ReferenceNumber", T.StringType()),
        T.StructField("PaymentDueDate", T.DateType()), T.StructField("DaysOverdue", T.IntegerType()),
        T.StructField("CurrentBalance", T.DecimalType(18, 2)),
        T.StructField("TotalBalance", T.DecimalType(38, 2)),
        T.StructField("RunningBalance", T.DecimalType(38, 2)),
        T.StructField("RemainingInvoiceBalance", T.DecimalType(38, 2)),
        T.StructField("report_date", T.DateType())])
    rows = spark.read.schema(schema).parquet(target)
    return rows.where(F.col("report_date").isin(*sorted(set(dates)))).select(
        "report_date", *BY_DATE_COLUMNS)


def aging_report_by_dates(spark: SparkSession, location: str,
                          dates: Sequence[dt.date] = DEFAULT_DATES,
                          run_id: str | None = None) -> DataFrame:
    """The report for each date, one partition per date in the shared work area.

    Every call computes the report anew, from the tables as they are. To resume a run that was
    stopped, pass the same ``run_id`` again: dates it has finished are then kept.
    """
    target = run_folder(spark, f"aging_report_by_dates/{run_id or uuid.uuid4().hex}", location)
    write_report_by_dates(load_tables(spark, location), target, dates)
    return read_report_by_dates(spark, target, dates)


def aging_report_by_dates_sql(dates: Sequence[dt.date] = DEFAULT_DATES) -> str:
    values = ", ".join(f"(DATE '{d.isoformat()}')" for d in sorted(set(dates)))
    return report_ctes() + f"""
SELECT d.report_date, r.CustomerCode, r.TransactionDate, r.ReferenceNumber, r.PaymentDueDate,
       CAST(r.PaymentDueDate - d.report_date AS INTEGER) AS DaysOverdue, r.CurrentBalance,
       r.TotalBalance, r.RunningBalance, r.RemainingInvoiceBalance
FROM rep r, (VALUES {values}) d(report_date)"""


AGING_REPORT_BY_DATES_SQL = aging_report_by_dates_sql()
