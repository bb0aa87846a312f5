"""Learned payment behaviour: late-payment risk, days to settle, and customer segments.

Features come only from data dated before each model's cut-off (documents by date, payments by
payment date, ledger by posting date) and from master data; labels of the training invoices are
computed from the same cut data, and invoices whose outcome the cut-off could still hide are left
out of training. Training and scoring are Spark ML pipelines, distributed like any other job. What
they read several times, the de-duplicated documents, the matched payments and the rows to learn from, is
written once to the shared folder instead of being worked out anew by every pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.settlement import ACCOUNT, match_payments
from ..session import ensure_checkpoint_dir
from ..sources.schema import CUSTOMER
from ..sources.tables import ErpTables, load_tables

RISK_CUTOFF = dt.date(2025, 1, 1)
RISK_SCORED = (dt.date(2025, 1, 1), dt.date(2025, 6, 30))
LATE_GRACE_DAYS = 30
DAYS_CUTOFF = dt.date(2024, 7, 1)
DAYS_SCORED = (dt.date(2024, 7, 1), dt.date(2024, 12, 31))


INVOICE_COLUMNS = [*ACCOUNT, "transaction_id", "transaction_date", "payment_due_date", "reference_number",
                   "current_balance", "application_code"]


def _clean_documents(t: ErpTables) -> DataFrame:
    """The de-duplicated documents with what the models need of them, written once.

    Repeats are found by comparing whole rows, which is dear and would be done again for each use.
    """
    ensure_checkpoint_dir(t.spark)
    return t.documents.select(*INVOICE_COLUMNS).checkpoint()


def customer_invoices(t: ErpTables, docs: DataFrame | None = None) -> DataFrame:
    """Customer documents with a positive amount."""
    docs = t.documents if docs is None else docs
    return (docs.where((F.col("account_type_code") == CUSTOMER) & (F.col("current_balance") > 0))
            .select(*INVOICE_COLUMNS))


def _cut(t: ErpTables, cutoff: dt.date, docs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    c = F.lit(cutoff)
    docs = (t.documents if docs is None else docs).where(F.col("transaction_date") < c)
    pays = t.payments.where(F.col("payment_date") < c)
    return docs, pays


def late_labels(invoices: DataFrame, pairs: DataFrame, grace_days: int = LATE_GRACE_DAYS
                ) -> DataFrame:
    """1.0 when less than the whole amount was paid within ``grace_days`` after the due date."""
    in_time = (pairs.where(F.col("payment_date") <= F.date_add("payment_due_date", grace_days))
               .groupBy("transaction_id").agg(F.sum("applied_amount").alias("__paid")))
    return (invoices.join(in_time, "transaction_id", "left")
            .withColumn("label", (F.coalesce("__paid", F.lit(0)) < F.col("current_balance"))
                        .cast("double"))
            .drop("__paid"))


def history_features(invoices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per customer, from one period's settled pairs: typical delay, lateness and volume."""
    delay = F.datediff("payment_date", "transaction_date").cast("double")
    late = F.datediff("payment_date", "payment_due_date").cast("double")
    per_pair = pairs.where(F.col("payment_date").isNotNull() & F.col("transaction_date").isNotNull())
    paid = per_pair.groupBy(*ACCOUNT).agg(
        F.avg(delay).alias("h_delay"), F.avg(late).alias("h_late_days"),
        F.avg((late > LATE_GRACE_DAYS).cast("double")).alias("h_late_share"),
        F.count(F.lit(1)).cast("double").alias("h_pairs"))
    volume = invoices.groupBy(*ACCOUNT).agg(
        F.count(F.lit(1)).cast("double").alias("h_invoices"),
        F.avg(F.log1p(F.col("current_balance").cast("double"))).alias("h_log_amount"))
    return volume.join(paid, ACCOUNT, "left")


def _document_features(invoices: DataFrame, master: DataFrame, history: DataFrame) -> DataFrame:
    terms = master.where(F.col("account_type_code") == CUSTOMER).select(
        *ACCOUNT, F.col("payment_term").cast("double").alias("f_term"))
    app = F.rtrim("application_code")
    return (invoices.join(terms, ACCOUNT, "left").join(history, ACCOUNT, "left")
            .withColumn("f_log_amount", F.log1p(F.col("current_balance").cast("double")))
            .withColumn("f_days_to_due",
                        F.datediff("payment_due_date", "transaction_date").cast("double"))
            .withColumn("f_month", F.month("transaction_date").cast("double"))
            .withColumn("f_invoice", (app == "Invoi").cast("double"))
            .withColumn("f_return", (app == "Retrn").cast("double")))


FEATURES = ["f_term", "f_log_amount", "f_days_to_due", "f_month", "f_invoice", "f_return",
            "h_delay", "h_late_days", "h_late_share", "h_pairs", "h_invoices", "h_log_amount"]


def _assembled(df: DataFrame) -> DataFrame:
    return df.fillna(-1.0, subset=["f_days_to_due", "f_month"]).fillna(0.0, subset=FEATURES)


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")


def late_payment_risk_model(spark: SparkSession, location: str,
                            cutoff: dt.date = RISK_CUTOFF,
                            scored: tuple[dt.date, dt.date] = RISK_SCORED) -> DataFrame:
    """Probability that an invoice due in the scored window is paid late, learned before it."""
    t = load_tables(spark, location)
    docs = _clean_documents(t)
    cut_docs, cut_pays = _cut(t, cutoff, docs)
    cut_pairs = match_payments(cut_docs, cut_pays).checkpoint()
    cut_invoices = (customer_invoices(t, docs).where(F.col("transaction_date") < F.lit(cutoff))
                    .where(F.col("payment_due_date").isNotNull()))
    history = history_features(cut_invoices, cut_pairs).checkpoint()
    # An invoice's outcome is known at the cut-off only once its grace period has passed.
    known = F.date_add("payment_due_date", LATE_GRACE_DAYS) < F.lit(cutoff)
    train = _assembled(_document_features(
        late_labels(cut_invoices.where(known), cut_pairs), t.master, history)
    ).select("label", *FEATURES).checkpoint()
    model = Pipeline(stages=[_assembler(), GBTClassifier(
        labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=7)]).fit(train)
    todo = (customer_invoices(t, docs)
            .where(F.col("payment_due_date").between(F.lit(scored[0]), F.lit(scored[1]))))
    scored_rows = model.transform(_assembled(_document_features(todo, t.master, history)))
    return scored_rows.select("transaction_id",
                              vector_to_array("probability")[1].alias("risk"))


def settled_invoices(invoices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Invoices paid in full by the pairs, with the days from the invoice to its last payment."""
    paid = pairs.groupBy("transaction_id").agg(F.sum("applied_amount").alias("__paid"),
                                               F.max("payment_date").alias("__last"))
    return (invoices.where(F.col("transaction_date").isNotNull()).join(paid, "transaction_id")
            .where(F.col("__paid") >= F.col("current_balance"))
            .withColumn("target", F.datediff("__last", "transaction_date").cast("double"))
            .drop("__paid", "__last"))


def payment_days_model(spark: SparkSession, location: str, cutoff: dt.date = DAYS_CUTOFF,
                       scored: tuple[dt.date, dt.date] = DAYS_SCORED) -> DataFrame:
    """Predicted days to settle for invoices dated in the scored window, learned before it."""
    t = load_tables(spark, location)
    docs = _clean_documents(t)
    cut_docs, cut_pays = _cut(t, cutoff, docs)
    cut_pairs = match_payments(cut_docs, cut_pays).checkpoint()
    cut_invoices = customer_invoices(t, docs).where(F.col("transaction_date") < F.lit(cutoff))
    history = history_features(cut_invoices, cut_pairs).checkpoint()
    train = _assembled(_document_features(settled_invoices(cut_invoices, cut_pairs),
                                          t.master, history)
                       ).select("target", *FEATURES).checkpoint()
    model = Pipeline(stages=[_assembler(), GBTRegressor(
        labelCol="target", featuresCol="features", lossType="absolute", maxIter=40,
        maxDepth=4, seed=7)]).fit(train)
    pairs = match_payments(docs, t.payments)
    todo = settled_invoices(
        customer_invoices(t, docs).where(F.col("transaction_date").between(F.lit(scored[0]),
                                                                           F.lit(scored[1]))), pairs)
    out = model.transform(_assembled(_document_features(todo, t.master, history)))
    return out.select("transaction_id",
                      F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_days"))


SEGMENT_FEATURES = ["avg_days_to_pay", "late_share", "partial_share", "log_invoiced"]


def customer_payment_segments(spark: SparkSession, location: str, k: int = 4,
                              seed: int = 7) -> DataFrame:
    """Customers grouped by payment behaviour (k-means on standardised features).

    Features per customer: amount-weighted days to pay, share of settled amount paid after the due
    date, share of invoices settled by more than one payment, and invoiced volume.
    """
    t = load_tables(spark, location)
    pairs = match_payments(t.documents, t.payments).where(F.col("account_type_code") == CUSTOMER)
    a = F.col("applied_amount").cast("double")
    days = F.datediff("payment_date", "transaction_date").cast("double")
    late = F.when(F.col("payment_date") > F.col("payment_due_date"), a).otherwise(0.0)
    per_invoice = pairs.groupBy("account_id", "transaction_id").agg(
        F.sum(a).alias("__paid"), F.sum(a * days).alias("__days"),
        F.sum(late).alias("__late"), F.count(F.lit(1)).alias("__n"))
    behaviour = per_invoice.groupBy("account_id").agg(
        (F.sum("__days") / F.sum("__paid")).alias("avg_days_to_pay"),
        (F.sum("__late") / F.sum("__paid")).alias("late_share"),
        F.avg((F.col("__n") > 1).cast("double")).alias("partial_share"))
    volume = (customer_invoices(t).groupBy("account_id")
              .agg(F.log1p(F.sum("current_balance").cast("double")).alias("log_invoiced")))
    masters = (t.master.where(F.col("account_type_code") == CUSTOMER)
               .select("account_id", "sales_channel_code").distinct())
    ensure_checkpoint_dir(spark)
    rows = (volume.join(behaviour, "account_id", "left").join(masters, "account_id", "left")
            .fillna(0.0, subset=SEGMENT_FEATURES)).checkpoint()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="__raw"),
        StandardScaler(inputCol="__raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")])
    model = pipeline.fit(rows)
    return model.transform(rows).select("account_id", "sales_channel_code", *SEGMENT_FEATURES,
                                        "segment")
