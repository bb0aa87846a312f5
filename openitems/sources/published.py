"""Tables that are replaced as a whole, and together, while others read them.

Each publication is written to a folder of its own and counts once it has succeeded completely: then an
empty marker file with its number and name appears in ``published``. Creating one file either happens or
does not, so readers find the earlier table or the new one, never a mix, and a writer that stops half-way
changes nothing for them. Earlier versions stay on disk for readers that still use them; remove those
folders under ``versions`` when nobody does.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _hadoop(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it knows it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def published_version(spark: SparkSession, folder: str) -> str | None:
    """The marker of the version that counts, or None before the first publication."""
    fs, markers = _hadoop(spark, f"{folder}/published")
    if not fs.exists(markers):
        return None
    return max((f.getPath().getName() for f in fs.listStatus(markers)), default=None)


def publish(spark: SparkSession, folder: str, tables: dict[str, DataFrame],
            check: Callable[[dict[str, DataFrame]], None] | None = None) -> None:
    """Write ``tables`` as the new version of those in ``folder``.

    ``check`` gets them as written, and may raise an exception to keep the earlier version.
    """
    name = uuid.uuid4().hex
    for table, df in tables.items():
        df.write.parquet(f"{folder}/versions/{name}/{table}")
    if check is not None:
        check({table: spark.read.parquet(f"{folder}/versions/{name}/{table}") for table in tables})
    before = published_version(spark, folder)
    number = int(before.split("-")[0]) + 1 if before else 1
    fs, marker = _hadoop(spark, f"{folder}/published/{number:012d}-{name}")
    fs.createNewFile(marker)


def read_published(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One of the tables in ``folder`` as last published."""
    version = published_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return spark.read.parquet(f"{folder}/versions/{version.split('-')[1]}/{table}")
