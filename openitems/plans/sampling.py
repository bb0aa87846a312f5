"""Monetary-unit sampling of open items for customer confirmation letters.

Every unit of money in the open items has the same chance of selection, so larger items are more
likely to be drawn: the items are laid end to end (a distributed running sum in a fixed order),
and an item is selected for each point ``start + k * interval`` that falls inside it. The sampling
interval is the total open amount divided by the sample size; the start is drawn from a seed, so
the sample can be reproduced.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import DEFAULT_REPORT_DATE
from ..operators.ranking import global_rank
from ..sources.schema import TOTAL
from ..sources.tables import load_tables
from .report import report_rows


def monetary_unit_sample(items: DataFrame, amount: str, order: list, size: int,
                         seed: int = 2025) -> DataFrame:
    """Items hit by the systematic money-unit selection, with ``hits`` (points inside the item)
    and the ``sampling_interval``; items of zero or negative amount are never drawn."""
    positive = items.where(F.col(amount) > 0)
    ranked = global_rank(positive, order, rank="__pos", value=amount, cumulative="__cum",
                         total="__all")
    interval = F.col("__all") / F.lit(size)
    start = F.lit(random.Random(seed).random()) * interval
    upper = F.floor((F.col("__cum") - start) / interval)
    lower = F.floor((F.col("__cum") - F.col(amount) - start) / interval)
    return (ranked.withColumn("hits", (upper - lower).cast("int"))
            .withColumn("sampling_interval", interval.cast(TOTAL))
            .where(F.col("hits") > 0)
            .drop("__pos", "__cum", "__all"))


def audit_sample_open_invoices(spark: SparkSession, location: str, size: int = 100,
                               seed: int = 2025,
                               report_date: dt.date = DEFAULT_REPORT_DATE) -> DataFrame:
    """A reproducible monetary-unit sample of the report's open items."""
    rows = report_rows(load_tables(spark, location), report_date, columns=[
        "CustomerCode", "CustomerDescription", "Address", "CityCode", "ReferenceNumber",
        "TransactionDate", "PaymentDueDate", "RemainingInvoiceBalance"])
    order = [F.col("CustomerCode").asc(), F.col("transaction_id").asc(), F.col("branch").asc()]
    return monetary_unit_sample(rows, "RemainingInvoiceBalance", order, size, seed)
