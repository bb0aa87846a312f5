"""Global order statistics without a single-partition window.

A window with no ``partitionBy`` pulls every row into one task. ``global_rank`` numbers rows in a
total order the way a distributed sort does: range-partition on the order, sort and number the rows of
each range where they are, then add the row counts (and running sums) of all earlier ranges. The per-range totals have
one row per partition, a size fixed by the partition count, so they are the only thing broadcast.

Range bounds come from sampling, which Spark does not promise to repeat identically, so the
range-partitioned rows are checkpointed once and both the per-range numbering and the per-range
totals read that one copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.schema import TOTAL


def global_rank(df: DataFrame, order: Sequence[Column], rank: str = "rank",
                value: str | None = None, cumulative: str = "cumulative",
                total: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``rank`` (1, 2, 3… in ``order``, which must be a total order) and, with ``value``, the
    running sum of ``value`` up to and including each row as ``cumulative`` and, with ``total``,
    the sum over all rows."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(df.sparkSession)
    # The lower 33 bits of the increasing ID count the rows of a partition. A window over the ranges would
    # deal them out again by hash, several to one task.
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + 1
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .select("*", F.spark_partition_id().alias("__gr_range"), position.alias("__gr_pos")).checkpoint())
    local = ranged
    aggs = [F.count(F.lit(1)).alias("__gr_rows")]
    if value is not None:
        w = Window.partitionBy("__gr_range").orderBy("__gr_pos")
        local = local.withColumn("__gr_run", F.sum(value).over(w))
        aggs.append(F.sum(value).alias("__gr_sum"))
    totals = ranged.groupBy("__gr_range").agg(*aggs)
    before = Window.orderBy("__gr_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__gr_range", F.coalesce(F.sum("__gr_rows").over(before), F.lit(0)).alias("__gr_off"),
        *([F.coalesce(F.sum("__gr_sum").over(before), F.lit(0)).alias("__gr_soff"),
           F.sum("__gr_sum").over(Window.partitionBy(F.lit(0))).alias("__gr_stot")]
          if value is not None else []))
    out = local.join(F.broadcast(offsets), "__gr_range").withColumn(
        rank, (F.col("__gr_off") + F.col("__gr_pos")).cast("long"))
    if value is not None:
        out = out.withColumn(cumulative, (F.col("__gr_soff") + F.col("__gr_run")).cast(TOTAL))
        if total is not None:
            out = out.withColumn(total, F.col("__gr_stot").cast(TOTAL))
    return out.drop("__gr_range", "__gr_pos", "__gr_run", "__gr_off", "__gr_soff", "__gr_stot")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k.

    ``orderBy().limit()`` keeps only k rows per partition before merging, so at most
    k × partitions rows ever meet in one place; the numbering window then sees k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def exclusive_running_max(df: DataFrame, order: str, value: str, out: str,
                          partitions: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows whose ``order`` is strictly smaller.

    Rows are first reduced to one per distinct ``order`` value, range-partitioned, scanned within
    each range, and combined with the maxima of all earlier ranges (one row per range).
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_value = df.groupBy(order).agg(F.max(value).alias("__m"))
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (per_value.repartitionByRange(n, F.col(order))
              .withColumn("__range", F.spark_partition_id()).checkpoint())
    w = Window.partitionBy("__range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__lm", F.max("__m").over(w))
    tops = ranged.groupBy("__range").agg(F.max("__m").alias("__top"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tops.select("__range", F.max("__top").over(before).alias("__om"))
    prefix = (local.join(F.broadcast(offsets), "__range")
              .select(order, F.greatest("__lm", "__om").alias(out)))
    return df.join(prefix, order, "left")
