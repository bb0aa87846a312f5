"""FIFO settlement: spread a balance over documents from the newest to the oldest.

The running sum is the heart of the report and the place where one large customer could sink a
cluster: a plain ``Window.partitionBy(customer)`` sends all of a customer's documents to one task.
``running_sum`` is a distributed prefix sum instead:

1. rows are first aggregated to one per place in the order (for the report: customer, date and
   reference) with partial aggregation, so a batch of a million equal rows becomes one row before
   any shuffle;
2. those are range-partitioned on customer and order, which cuts a large customer, and even a single
   busy day, into ranges of about equal size, and each range is summed on its own;
3. each customer's total of a range is carried into that customer's later ranges. Only customers that
   lie across a cut have any, so at most one total per range is carried;
4. rows get the sum of their place by one equi-join, which AQE splits if a single place is hot.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import is_open, remaining_amount
from ..session import ensure_checkpoint_dir
from ..sources.schema import TOTAL


@dataclass(frozen=True)
class Level:
    """One sort key of the running order.

    ``expr`` may be a column name or an expression; ``descending`` orders it newest first, and nulls
    always sort last.
    """

    name: str
    expr: str | Column | None = None
    descending: bool = False

    def column(self) -> Column:
        if self.expr is None:
            return F.col(self.name)
        return F.col(self.expr) if isinstance(self.expr, str) else self.expr

    def order(self) -> Column:
        c = F.col(self.name)
        return c.desc_nulls_last() if self.descending else c.asc_nulls_last()


def null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on columns that may be null, null matching null; the key columns appear once.

    The right side's columns are renamed first, so joining two frames derived from the same source
    never produces ambiguous references.
    """
    on = list(on)
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in on else F.col(c)
                             for c in right.columns])
    cond = None
    for c in on:
        part = left[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = part if cond is None else cond & part
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined
    return joined.drop(*[f"__r_{c}" for c in on])


def in_ranges(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Number ranges of ``order`` of about equal size, each held by one task, as ``__range``.

    The result is written to the shared folder: a range partitioning that is computed again may cut
    elsewhere, and whoever reads the ranges twice would see rows move between them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()).checkpoint()


def running(ranged: DataFrame, partition: Sequence[str], order: Sequence[Column],
            values: dict[str, str], how: Callable[[str], Column] = F.sum) -> DataFrame:
    """Add for each of ``values`` (new column: column) its running sum, or maximum with ``F.max``.

    ``ranged`` comes from :func:`in_ranges`, ordered by ``partition`` and ``order``, which must be a
    total order within a partition. Nulls are skipped; a sum over nulls alone is null.
    """
    part = list(partition)
    within = Window.partitionBy(*part, "__range").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*part).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", *[how(v).over(within).alias(name) for name, v in values.items()])
    carried = (ranged.groupBy(*part, "__range").agg(*[how(v).alias(name) for name, v in values.items()])
               .select(*part, "__range", F.count(F.lit(1)).over(earlier).alias("__earlier"),
                       *[how(name).over(earlier).alias(f"__c_{name}") for name in values])
               .where(F.col("__earlier") > 0).drop("__earlier"))
    # Only partitions that lie across a cut carry anything, so this is one row per range at most, a
    # number fixed by the partition count: safe to broadcast.
    joined = null_safe_join(local, F.broadcast(carried), [*part, "__range"], "left")

    def combined(name: str) -> Column:
        own, before = F.col(name), F.col(f"__c_{name}")
        return F.greatest(own, before) if how is F.max else F.coalesce(own + before, own, before)

    return joined.select(*[c for c in ranged.columns], *[combined(name).alias(name) for name in values])


def running_sum(df: DataFrame, partition: Sequence[str], levels: Sequence[Level],
                value: str, out: str = "running_balance") -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same partition that sort at or before
    this row by ``levels``, rows equal on every level sharing one sum (a RANGE frame).

    Nulls in ``value`` are skipped; the sum is null when no non-null value is in the frame, as a SQL
    window sum is. Make the last level unique (e.g. an ID) to get one sum per row.

    The rows are written to the shared folder first: they are read twice, for the sums and to receive
    them, and what they come from is dearer than a copy.
    """
    part = list(partition)
    ensure_checkpoint_dir(df.sparkSession)
    keyed = df.select("*", *[lv.column().alias(f"__k{i}") for i, lv in enumerate(levels)]).checkpoint()
    keys = [f"__k{i}" for i in range(len(levels))]
    order = [Level(k, descending=lv.descending).order() for k, lv in zip(keys, levels)]

    places = keyed.groupBy(*part, *keys).agg(F.sum(value).cast(TOTAL).alias("__s"))
    sums = running(in_ranges(places, [*part, *order]), part, order, {"__sum": "__s"})
    # There may be as many sums as rows, and more than the size of the source files tells: never broadcast.
    per_place = sums.select(*part, *keys, F.col("__sum").cast(TOTAL).alias(out)).hint("merge")
    return null_safe_join(keyed, per_place, part + keys).select(*df.columns, out)


def report_order(reference: str = "reference_number", date: str = "transaction_date",
                 unique_by: str | None = None) -> list[Level]:
    """Newest first: date descending, then reference descending, nulls last.

    With ``unique_by`` rows equal on date and reference are ordered by that column descending, so
    every row gets its own running sum.
    """
    levels = [Level(date, descending=True), Level(reference, descending=True)]
    return levels + ([Level(unique_by, descending=True)] if unique_by is not None else [])


def fifo_allocate(df: DataFrame, key: str | Sequence[str] = "customer_code",
                  amount: str = "current_balance",
                  total: str = "total_balance", levels: Sequence[Level] | None = None,
                  keep_open: bool = True) -> DataFrame:
    """Settle ``total`` against the rows of each ``key`` newest first.

    Adds ``running_balance`` and ``remaining_invoice_balance``; with ``keep_open`` only rows whose
    newer documents have not used up the balance are kept (a null amount is never kept).
    """
    levels = list(levels) if levels is not None else report_order()
    ran = running_sum(df, [key] if isinstance(key, str) else list(key), levels, amount)
    out = ran.withColumn("remaining_invoice_balance",
                         remaining_amount(amount, "running_balance", total))
    if keep_open:
        out = out.where(is_open(amount, "running_balance", total))
    return out


def closure_labels(df: DataFrame, amount: str = "current_balance",
                   total: str = "total_balance", running: str = "running_balance") -> DataFrame:
    """Label rows 'open', 'partial' or 'closed' with their open amount."""
    a, r, t = F.col(amount), F.col(running), F.col(total)
    opened = (t > 0) & ((r - a) < t)
    status = (F.when(opened & (r <= t), F.lit("open"))
              .when(opened & (t < r), F.lit("partial"))
              .otherwise(F.lit("closed")))
    amount_open = (F.when(status == "open", a)
                   .when(status == "partial", t - (r - a))
                   .otherwise(F.lit(0))).cast(TOTAL)
    return df.withColumn("status", status).withColumn("open_amount", amount_open)
