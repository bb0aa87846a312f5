"""Late documents in an arrival stream, judged by an exact per-document watermark.

A document's watermark is the latest document date among documents entered strictly earlier,
minus a lag. Spark's own streaming watermark only moves between micro-batches, which would make the
verdict depend on how arrivals are batched; here it is computed per document, so any batching
gives the same answer, also one that parts documents entered at the same moment. Documents must arrive in
the order of ``entered_at``.

The state carried between batches is the latest date seen so far, the latest one before the last moment of
entry, and the IDs already counted; all live in change logs in the job's folder. A day's totals are emitted
once, by the batch after which no more documents can count for that day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import sum_money
from ..operators.ranking import exclusive_running_max
from ..sources.tables import conform
from .store import ChangeLog, bucket_of

DEFAULT_LAG_DAYS = 30

_SEEN = T.StructType([T.StructField("transaction_id", T.LongType()),
                      T.StructField("bucket", T.IntegerType())])
_PROGRESS = T.StructType([
    T.StructField("last_entered_at", T.TimestampNTZType()), T.StructField("latest_date", T.DateType()),
    T.StructField("latest_before", T.DateType())])
LATE = T.StructType([
    T.StructField("transaction_id", T.LongType()), T.StructField("transaction_date", T.DateType()),
    T.StructField("entered_at", T.TimestampNTZType()),
    T.StructField("watermark_date", T.DateType())])
_DAILY = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("company_code", T.StringType()),
    T.StructField("documents", T.LongType()), T.StructField("amount", T.DecimalType(38, 2))])


@dataclass(frozen=True)
class Progress:
    """What earlier batches tell about the watermarks of later documents.

    ``latest_before`` is the latest document date among those entered before ``last_entered_at``: more
    documents of that very moment may follow, and they are not judged by each other's dates.
    """

    last_entered_at: dt.datetime | None = None
    latest_date: dt.date | None = None
    latest_before: dt.date | None = None

    def after(self, docs: DataFrame) -> Progress:
        """Progress once ``docs``, a later batch, have been seen too."""
        last = docs.agg(F.max("entered_at")).first()[0]
        if last is None:
            return self
        newest = docs.agg(F.max("transaction_date"),
                          F.max(F.when(F.col("entered_at") < _moment(last), F.col("transaction_date")))).first()
        moved_on = self.last_entered_at is None or last > self.last_entered_at
        return Progress(last if moved_on else self.last_entered_at, _latest(self.latest_date, newest[0]),
                        _latest(self.latest_date, newest[1]) if moved_on else self.latest_before)


def _moment(value: dt.datetime | None) -> Column:
    """A moment as written, without a time zone."""
    return F.lit(None if value is None else value.isoformat()).cast("timestamp_ntz")


def _latest(*dates: dt.date | None) -> dt.date | None:
    return max((d for d in dates if d is not None), default=None)


def with_watermarks(docs: DataFrame, progress: Progress, lag_days: int) -> DataFrame:
    """Add ``watermark_date`` to each document, going on from earlier batches."""
    prior = exclusive_running_max(docs, "entered_at", "transaction_date", "__prior")
    before = (F.when(F.col("entered_at") <= _moment(progress.last_entered_at), F.lit(progress.latest_before))
              .otherwise(F.lit(progress.latest_date))).cast("date")
    return prior.withColumn("watermark_date", F.date_sub(F.greatest("__prior", before), lag_days)).drop("__prior")


class LateDocumentStore:
    """Per-batch logs of counted IDs, progress, late documents, daily counts and final daily totals."""

    def __init__(self, spark: SparkSession, root: str, lag_days: int = DEFAULT_LAG_DAYS):
        self.spark = spark
        self.lag_days = lag_days
        self.seen = ChangeLog(spark, f"{root}/log/seen", _SEEN)
        self.progress = ChangeLog(spark, f"{root}/log/progress", _PROGRESS)
        self.late = ChangeLog(spark, f"{root}/late", LATE)
        self.daily = ChangeLog(spark, f"{root}/log/daily", _DAILY)
        self.final = ChangeLog(spark, f"{root}/daily", _DAILY)

    def apply(self, documents: DataFrame, batch: int) -> None:
        seen = self.seen.rows(before=batch)
        docs = (conform(documents, "account_transactions").dropDuplicates(["transaction_id"])
                .join(seen.select("transaction_id"), "transaction_id", "left_anti")).checkpoint()
        before = self._progress(before=batch)
        after = before.after(docs)
        judged = with_watermarks(docs, before, self.lag_days)
        dated = F.col("transaction_date").isNotNull()
        is_late = dated & (F.col("transaction_date") < F.col("watermark_date"))
        self.late.write(judged.where(is_late).select(*LATE.fieldNames()), batch)
        counted = judged.where(dated & ~F.coalesce(is_late, F.lit(False)))
        self.daily.write(counted.groupBy(F.col("transaction_date").alias("day"),
                                         F.rtrim("company_code").alias("company_code"))
                         .agg(F.count(F.lit(1)).alias("documents"),
                              sum_money("current_balance").alias("amount")), batch)
        totals = self._totals(before=batch + 1)
        self.final.write(totals.where(self._is_final(after) & ~self._is_final(before)), batch)
        self.progress.write(self.spark.createDataFrame([astuple(after)], _PROGRESS), batch)
        self.seen.write(docs.select("transaction_id", bucket_of("transaction_id").alias("bucket")),
                        batch, cluster_by="bucket")

    def late_documents(self) -> DataFrame:
        return self.late.rows().select(*LATE.fieldNames())

    def _progress(self, before: int) -> Progress:
        last = self.progress.rows(before).orderBy(F.col("batch").desc()).select(*_PROGRESS.fieldNames()).first()
        return Progress(*last) if last else Progress()

    def _is_final(self, progress: Progress) -> Column:
        """Whether every document still to come for a day would be late."""
        return F.coalesce(F.col("day") < F.date_sub(F.lit(progress.latest_before).cast("date"), self.lag_days),
                          F.lit(False))

    def _totals(self, before: int | None = None) -> DataFrame:
        """Totals of all counted documents so far."""
        return (self.daily.rows(before).groupBy("day", "company_code")
                .agg(F.sum("documents").alias("documents"),
                     F.sum("amount").cast("decimal(38,2)").alias("amount")))

    def daily_totals(self, final_only: bool = False) -> DataFrame:
        """Totals per day and company: those emitted as final and, unless ``final_only``, the totals so
        far of the days that are still open."""
        final = self.final.rows().select(*_DAILY.fieldNames())
        if final_only:
            return final
        return final.unionByName(self._totals().join(final.select("day").distinct(), "day", "left_anti"))
