"""An open-items table kept current from batches of new documents and ledger rows.

Each batch is applied in four steps:

1. new rows are de-duplicated and compared with the change logs, so repeats of rows received in
   earlier batches are ignored;
2. the customers it affects are those receiving new document rows, those whose balance moves,
   and those with linked-vendor rows whose balance (looked up by the vendor's code, as the report
   does) moves;
3. those customers' rows are read back from the logs (only their buckets), settled against their
   balances and written over their buckets of the output table;
4. only then are the new rows logged.

Writing the output before the logs makes a stopped batch safe to replay: the replay sees the same
earlier rows, recomputes the same customers and writes the same files. A batch whose rows were all
seen before affects no customer and changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import DEFAULT_REPORT_DATE, days_overdue
from ..operators.balances import balance_totals, ledger_rows
from ..operators.documents import owned_documents
from ..operators.fifo import fifo_allocate
from ..sources.schema import MONEY, TOTAL
from ..sources.tables import conform
from .store import DEFAULT_BUCKETS, BucketedTable, ChangeLog, bucket_of

REPORT = "report"
CUSTOMER_INVOICES = "customer_invoices"

_DOC_LOG = T.StructType([
    T.StructField("transaction_id", T.LongType()), T.StructField("branch", T.StringType()),
    T.StructField("customer_code", T.StringType()), T.StructField("owner_id", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("reference_number", T.StringType()),
    T.StructField("payment_due_date", T.DateType()), T.StructField("current_balance", MONEY),
    T.StructField("bucket", T.IntegerType())])
_LEDGER_LOG = T.StructType([
    T.StructField("ledger_id", T.LongType()), T.StructField("customer_code", T.StringType()),
    T.StructField("amount_debit", MONEY), T.StructField("amount_credit", MONEY),
    T.StructField("bucket", T.IntegerType())])

OUTPUTS = {
    REPORT: (T.StructType([
        T.StructField("transaction_id", T.LongType()), T.StructField("branch", T.StringType()),
        T.StructField("CustomerCode", T.StringType()), T.StructField("TotalBalance", TOTAL),
        T.StructField("RunningBalance", TOTAL), T.StructField("RemainingInvoiceBalance", TOTAL),
        T.StructField("DaysOverdue", T.IntegerType())]), ["CustomerCode"]),
    CUSTOMER_INVOICES: (T.StructType([
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_code", T.StringType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("reference_number", T.StringType()),
        T.StructField("current_balance", MONEY), T.StructField("total_balance", TOTAL),
        T.StructField("running_balance", TOTAL),
        T.StructField("remaining_invoice_balance", TOTAL)]), ["customer_code"]),
}


class OpenItemsStore:
    """Open items under ``root``: change logs of documents and ledger rows, and the output.

    ``kind`` is ``"report"`` (the report's rows, both branches, with ``DaysOverdue`` at
    ``report_date``) or ``"customer_invoices"`` (open customer invoices only).
    """

    def __init__(self, spark: SparkSession, root: str, master: DataFrame, relations: DataFrame,
                 kind: str = REPORT, report_date: dt.date = DEFAULT_REPORT_DATE,
                 buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.master = master
        self.relations = relations
        self.kind = kind
        self.report_date = report_date
        self.buckets = buckets
        self.docs = ChangeLog(spark, f"{root}/log/documents", _DOC_LOG)
        self.ledger = ChangeLog(spark, f"{root}/log/ledger", _LEDGER_LOG)
        schema, key = OUTPUTS[kind]
        self.output = BucketedTable(spark, f"{root}/open_items", schema, key)

    def table(self) -> DataFrame:
        return self.output.read()

    def _bucket(self, c: str) -> F.Column:
        return bucket_of(c, buckets=self.buckets)

    def apply(self, documents: DataFrame, ledger: DataFrame, batch: int) -> None:
        """Merge one batch of raw document and ledger rows."""
        seen_docs = self.docs.rows(before=batch)
        seen_ledger = self.ledger.rows(before=batch)

        docs = (conform(documents, "account_transactions").dropDuplicates(["transaction_id"])
                .join(seen_docs.select("transaction_id").distinct(), "transaction_id", "left_anti"))
        new_rows = (owned_documents(docs, self.master, self.relations)
                    .withColumn("bucket", self._bucket("customer_code"))
                    .select(*_DOC_LOG.fieldNames()))
        if self.kind == CUSTOMER_INVOICES:
            new_rows = new_rows.where(F.col("branch") == "customer")
        new_rows = new_rows.checkpoint()

        led = (conform(ledger, "general_ledger").dropDuplicates(["ledger_id"])
               .join(seen_ledger.select("ledger_id").distinct(), "ledger_id", "left_anti"))
        new_ledger = (ledger_rows(led, self.relations, extra=("ledger_id",))
                      .withColumn("bucket", self._bucket("customer_code"))
                      .select(*_LEDGER_LOG.fieldNames())).checkpoint()

        all_docs = seen_docs.drop("batch").unionByName(new_rows)
        all_ledger = seen_ledger.drop("batch").unionByName(new_ledger)

        moved = new_ledger.select("customer_code").distinct()
        vendor_pairs = (all_docs.where(F.col("branch") == "vendor")
                        .select("owner_id", "customer_code").distinct())
        affected = (new_rows.select("customer_code")
                    .unionByName(moved)
                    .unionByName(vendor_pairs.join(moved.withColumnRenamed("customer_code", "owner_id"),
                                                   "owner_id", "left_semi").select("customer_code"))
                    .distinct()
                    .withColumn("bucket", self._bucket("customer_code"))).checkpoint()

        rows = (all_docs.join(F.broadcast(affected.select("bucket").distinct()), "bucket",
                              "left_semi")
                .join(affected.select("customer_code"), "customer_code", "left_semi"))
        owners = rows.select(F.col("owner_id").alias("customer_code")).distinct()
        balances = balance_totals(
            all_ledger.join(owners.withColumn("bucket", self._bucket("customer_code")),
                            ["customer_code", "bucket"], "left_semi"))
        fresh = self._settle(rows, balances)

        key = OUTPUTS[self.kind][1][0]
        self.output.replace(fresh, affected.withColumnRenamed("customer_code", key))
        self.docs.write(new_rows, batch, cluster_by="bucket")
        self.ledger.write(new_ledger, batch, cluster_by="bucket")

    def _settle(self, rows: DataFrame, balances: DataFrame) -> DataFrame:
        bal = balances.select(F.col("customer_code").alias("__owner"),
                              F.col("total_balance").alias("__t"))
        valued = (rows.join(bal, F.col("owner_id") == F.col("__owner"), "left")
                  .withColumn("total_balance", F.coalesce("__t", F.lit(0)).cast(TOTAL))
                  .where(F.col("total_balance") > 0))
        settled = fifo_allocate(valued)
        if self.kind == CUSTOMER_INVOICES:
            return settled.select(*OUTPUTS[CUSTOMER_INVOICES][0].fieldNames(), "bucket")
        return settled.select(
            "transaction_id", "branch", F.col("customer_code").alias("CustomerCode"),
            F.col("total_balance").alias("TotalBalance"),
            F.col("running_balance").alias("RunningBalance"),
            F.col("remaining_invoice_balance").alias("RemainingInvoiceBalance"),
            days_overdue("payment_due_date", self.report_date).alias("DaysOverdue"), "bucket")
