"""Invoice–payment settlement kept current as documents and payments arrive.

Per batch, the accounts receiving new invoices or payments are re-settled from everything received
so far for them (only their buckets are read), and their allocation rows are replaced; a late,
older invoice therefore moves the allocations of its account, as it should. Logs are written after
the output, so a replayed batch recomputes and rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.settlement import ACCOUNT, match_payments
from ..sources.schema import MONEY, TOTAL
from ..sources.tables import conform
from .store import DEFAULT_BUCKETS, BucketedTable, ChangeLog, bucket_of

_INVOICES = T.StructType([
    T.StructField("account_type_code", T.IntegerType()), T.StructField("account_id", T.StringType()),
    T.StructField("transaction_id", T.LongType()), T.StructField("transaction_date", T.DateType()),
    T.StructField("reference_number", T.StringType()),
    T.StructField("payment_due_date", T.DateType()), T.StructField("current_balance", MONEY),
    T.StructField("bucket", T.IntegerType())])
_PAYMENTS = T.StructType([
    T.StructField("account_type_code", T.IntegerType()), T.StructField("account_id", T.StringType()),
    T.StructField("payment_id", T.LongType()), T.StructField("payment_date", T.DateType()),
    T.StructField("amount", MONEY), T.StructField("bucket", T.IntegerType())])
PAIRS = T.StructType([
    T.StructField("account_type_code", T.IntegerType()), T.StructField("account_id", T.StringType()),
    T.StructField("transaction_id", T.LongType()), T.StructField("payment_id", T.LongType()),
    T.StructField("applied_amount", TOTAL), T.StructField("transaction_date", T.DateType()),
    T.StructField("payment_due_date", T.DateType()), T.StructField("payment_date", T.DateType())])


class SettlementStore:
    """Change logs of invoices and payments, and the current allocation table."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.buckets = buckets
        self.invoices = ChangeLog(spark, f"{root}/log/invoices", _INVOICES)
        self.payments = ChangeLog(spark, f"{root}/log/payments", _PAYMENTS)
        self.output = BucketedTable(spark, f"{root}/allocations", PAIRS, ACCOUNT)

    def table(self) -> DataFrame:
        return self.output.read()

    def apply(self, documents: DataFrame, payments: DataFrame, batch: int) -> None:
        seen_inv = self.invoices.rows(before=batch)
        seen_pay = self.payments.rows(before=batch)
        bucket = bucket_of(*ACCOUNT, buckets=self.buckets)
        inv = (conform(documents, "account_transactions").dropDuplicates(["transaction_id"])
               .dropna(subset=ACCOUNT)
               .join(seen_inv.select("transaction_id"), "transaction_id", "left_anti")
               .withColumn("bucket", bucket).select(*_INVOICES.fieldNames())).checkpoint()
        pay = (conform(payments, "payments").dropDuplicates(["payment_id"]).dropna(subset=ACCOUNT)
               .join(seen_pay.select("payment_id"), "payment_id", "left_anti")
               .withColumn("bucket", bucket).select(*_PAYMENTS.fieldNames())).checkpoint()
        affected = (inv.select(*ACCOUNT, "bucket").unionByName(pay.select(*ACCOUNT, "bucket"))
                    .distinct()).checkpoint()
        buckets = F.broadcast(affected.select("bucket").distinct())

        def of_affected(log: DataFrame, new: DataFrame) -> DataFrame:
            rows = log.drop("batch").unionByName(new)
            return (rows.join(buckets, "bucket", "left_semi")
                    .join(affected.select(*ACCOUNT), ACCOUNT, "left_semi"))

        pairs = match_payments(of_affected(seen_inv, inv), of_affected(seen_pay, pay))
        self.output.replace(pairs.withColumn("bucket", bucket), affected)
        self.invoices.write(inv, batch, cluster_by="bucket")
        self.payments.write(pay, batch, cluster_by="bucket")
