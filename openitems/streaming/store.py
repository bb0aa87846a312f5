"""Storage for incremental and streaming jobs: change logs and tables rewritten per bucket.

* ``ChangeLog`` keeps the rows received so far, one partition per batch. Writing a batch
  overwrites only that batch's partition, so replaying a batch after a failure writes the same
  files again instead of adding copies; readers can ask for the rows of earlier batches only.
* ``BucketedTable`` is a derived table partitioned by a hash bucket of its key. Replacing the rows
  of some keys writes new files for the buckets holding them beside the old ones; a list of each bucket's
  current files is then published as a whole. Readers find the table before or after a replacement,
  never a mix, also when the writer stops half-way. Replaced files stay for readers that still use them.

The bucket count is fixed per store, so the bucket list of a batch is bounded and safe to
broadcast.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ensure_checkpoint_dir
from ..sources.published import publish, published_version, read_published

DEFAULT_BUCKETS = 64


def bucket_of(*cols: str | Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Stable hash bucket of a key."""
    return F.pmod(F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols]),
                  F.lit(buckets)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class ChangeLog:
    """Rows received so far from one source, partitioned by batch."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def _full_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField("batch", T.LongType())])

    def rows(self, before: int | None = None) -> DataFrame:
        """Rows of all batches (or of batches before ``before``)."""
        if not _exists(self.spark, self.path):
            return self.spark.createDataFrame([], self._full_schema())
        rows = self.spark.read.schema(self._full_schema()).parquet(self.path)
        return rows if before is None else rows.where(F.col("batch") < before)

    def write(self, rows: DataFrame, batch: int, cluster_by: str | None = None) -> None:
        out = rows.select(*self.schema.fieldNames()).withColumn("batch", F.lit(batch).cast("long"))
        if cluster_by:
            # Sorted within files so that filters on the bucket skip row groups.
            out = out.sortWithinPartitions(cluster_by)
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(self.path))


class BucketedTable:
    """A table partitioned by ``bucket`` whose rows are replaced per key."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 key: Sequence[str]):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)

    def _current(self) -> dict[int, str]:
        """The folder that holds each bucket's current rows; at most one entry per bucket."""
        if published_version(self.spark, self.path) is None:
            return {}
        return {r["bucket"]: r["folder"] for r in read_published(self.spark, self.path, "buckets").collect()}

    def _rows(self, current: dict[int, str]) -> DataFrame:
        """Rows of the given buckets, each from its folder."""
        schema = T.StructType(list(self.schema.fields) + [T.StructField("folder", T.StringType()),
                                                          T.StructField("bucket", T.IntegerType())])
        if not current:
            return self.spark.createDataFrame([], schema).drop("folder")
        folders = [f"{self.path}/rows/folder={folder}" for folder in sorted(set(current.values()))]
        rows = self.spark.read.schema(schema).option("basePath", f"{self.path}/rows").parquet(*folders)
        wanted = [f"{folder}/{bucket}" for bucket, folder in current.items()]
        return rows.where(F.concat_ws("/", "folder", "bucket").isin(wanted)).drop("folder")

    def read(self) -> DataFrame:
        return self._rows(self._current()).select(*self.schema.fieldNames())

    def replace(self, fresh: DataFrame, affected: DataFrame) -> None:
        """Replace the rows of the keys in ``affected`` (key columns and ``bucket``) by ``fresh``
        (table columns and ``bucket``). Without affected keys the table stays as it is."""
        ensure_checkpoint_dir(self.spark)
        buckets = [r["bucket"] for r in affected.select("bucket").distinct().collect()]
        if not buckets:
            return
        current = self._current()
        kept = (self._rows({b: current[b] for b in buckets if b in current})
                .join(affected.select(*self.key).distinct(), self.key, "left_anti"))
        columns = [*self.schema.fieldNames(), "bucket"]
        folder = uuid.uuid4().hex
        (kept.select(*columns).unionByName(fresh.select(*columns))
         .write.partitionBy("bucket").parquet(f"{self.path}/rows/folder={folder}"))
        current |= dict.fromkeys(buckets, folder)
        publish(self.spark, self.path, {"buckets": self.spark.createDataFrame(
            list(current.items()), "bucket int, folder string").coalesce(1)})
