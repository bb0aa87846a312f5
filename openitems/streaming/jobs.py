"""Structured Streaming jobs over ERP change feeds.

Each job reads its inputs as streams (any streaming source with the declared schema, typically
files landing in a folder), processes micro-batches with ``foreachBatch`` into the stores of this
package, and keeps Spark's progress checkpoint next to the store. A restarted job resumes from the
checkpoint; because every batch write is idempotent per batch ID, a batch that was running when the
job stopped is simply written again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ..operators.balances import vendor_links
from ..sources.schema import CUSTOMER, SCHEMAS, TOTAL, VENDOR
from ..sources.tables import conform
from .open_items import CUSTOMER_INVOICES, OpenItemsStore
from .settlement import SettlementStore
from .watermark import LateDocumentStore


def read_feed(spark: SparkSession, folder: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of one table's rows from Parquet files landing in ``folder``, oldest file first."""
    return (spark.readStream.schema(SCHEMAS[table])
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


def _tagged(kind: str, df: DataFrame, other: tuple[str, DataFrame]) -> DataFrame:
    """Rows of one stream under a kind tag, with a null struct standing in for the other."""
    other_kind, other_df = other
    return df.select(F.lit(kind).alias("__kind"),
                     F.struct(*[F.col(c) for c in df.columns]).alias(kind),
                     F.lit(None).cast(T.StructType(other_df.schema.fields)).alias(other_kind))


def merge_feeds(first: tuple[str, DataFrame], second: tuple[str, DataFrame]) -> DataFrame:
    """One stream carrying the rows of two streams, each under its own struct column."""
    a = _tagged(first[0], first[1], second)
    b = _tagged(second[0], second[1], first)
    return a.unionByName(b)


def _split(batch: DataFrame, kind: str) -> DataFrame:
    return batch.where(F.col("__kind") == kind).select(f"{kind}.*")


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         trigger_once: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def open_invoices_stream(spark: SparkSession, documents: DataFrame, ledger: DataFrame,
                         master: DataFrame, relations: DataFrame, root: str,
                         trigger_once: bool = True) -> tuple[StreamingQuery, OpenItemsStore]:
    """Keep the open customer invoices current as documents and ledger rows stream in."""
    store = OpenItemsStore(spark, f"{root}/store", master, relations, kind=CUSTOMER_INVOICES)
    feed = merge_feeds(("document", documents), ("ledger", ledger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        store.apply(_split(batch, "document"), _split(batch, "ledger"), batch_id)
        batch.unpersist()

    return _run(feed, handle, f"{root}/checkpoint", trigger_once), store


def match_payments_stream(spark: SparkSession, documents: DataFrame, payments: DataFrame,
                          root: str, trigger_once: bool = True
                          ) -> tuple[StreamingQuery, SettlementStore]:
    """Keep invoice–payment allocations current as documents and payments stream in."""
    store = SettlementStore(spark, f"{root}/store")
    feed = merge_feeds(("document", documents), ("payment", payments))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        store.apply(_split(batch, "document"), _split(batch, "payment"), batch_id)
        batch.unpersist()

    return _run(feed, handle, f"{root}/checkpoint", trigger_once), store


def late_documents_stream(spark: SparkSession, documents: DataFrame, root: str,
                          lag_days: int = 30, trigger_once: bool = True
                          ) -> tuple[StreamingQuery, LateDocumentStore]:
    """Flag late documents and count the others per day and company as documents stream in."""
    store = LateDocumentStore(spark, f"{root}/store", lag_days)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, batch_id)

    return _run(documents, handle, f"{root}/checkpoint", trigger_once), store


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start_with_state_on_disk(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a stream whose state lives on the executors' disks instead of in their memory.

    A stream takes its settings from the session as it starts, so the session gets its own back.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, STATE_ON_DISK)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


BALANCE_COLUMNS = ["customer_code", "amount_debit", "amount_credit", "total_balance"]


def customer_balances_stream(spark: SparkSession, ledger: DataFrame, relations: DataFrame,
                             root: str, trigger_once: bool = True) -> StreamingQuery:
    """Maintain customer balances with Spark's own streaming state.

    A ledger row counts once, however late it or a copy of it arrives, so the state remembers every
    ledger ID, on disk. Each row is then re-keyed to the customers it counts for (its own code, or every
    customer a vendor is linked to) through one stream–static join, and summed in the streaming
    aggregation's state store. Every batch writes a new version of the full balance table beside the
    one before, so readers always find a complete one.
    """
    links = (vendor_links(relations).groupBy(F.col("vendor_code").alias("__vendor"))
             .agg(F.collect_set("customer_code").alias("__customers")))
    rows = (conform(ledger, "general_ledger").dropDuplicates(["ledger_id"])
            .join(links, (F.col("account_type_code") == VENDOR)
                  & (F.col("account_id") == F.col("__vendor")), "left"))
    targets = (F.when(F.col("account_type_code") == CUSTOMER, F.array(F.col("account_id")))
               .when(F.col("account_type_code") == VENDOR,
                     F.coalesce(F.col("__customers"), F.array().cast("array<string>")))
               .otherwise(F.array().cast("array<string>")))
    keyed = rows.select(F.explode(targets).alias("customer_code"), "amount_debit", "amount_credit")
    sums = keyed.groupBy("customer_code").agg(F.sum("amount_debit").alias("__d"),
                                              F.sum("amount_credit").alias("__c"))
    out = f"{root}/balances"

    def handle(batch: DataFrame, batch_id: int) -> None:
        d = F.coalesce(F.col("__d"), F.lit(0)).cast(TOTAL)
        c = F.coalesce(F.col("__c"), F.lit(0)).cast(TOTAL)
        (batch.select("customer_code", d.alias("amount_debit"), c.alias("amount_credit"),
                      (d - c).cast(TOTAL).alias("total_balance"))
         .write.mode("overwrite").parquet(f"{out}/version={batch_id}"))

    writer = (sums.writeStream.outputMode("complete").foreachBatch(handle)
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return _start_with_state_on_disk(writer, spark)


def read_balances(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of the balance table."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(f"{root}/balances")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = [int(status.getPath().getName().removeprefix("version="))
                for status in files.listStatus(folder)
                if files.exists(hadoop.Path(status.getPath(), "_SUCCESS"))]
    return spark.read.parquet(f"{root}/balances/version={max(versions)}").select(*BALANCE_COLUMNS)
