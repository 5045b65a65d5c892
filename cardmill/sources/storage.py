"""Storage helpers: partition-replacing writes, counts, table publishing.

Writes replace whole partitions with Spark's dynamic partition overwrite:
only the partitions present in the written frame are swapped, at job commit,
so a failed write leaves the previous content visible and a re-run of the
same partition replaces it instead of adding a copy.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small file."""
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears complete under its name, or not at all."""
    fs, p = _fs_path(spark, path)
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(draft)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not fs.rename(draft, p):
        fs.delete(draft, False)
        if not fs.exists(p):
            raise OSError(f"could not write {path}")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` committed (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


#: Files that a task may have open at once while it writes partitions.
OPEN_FILES = 32


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Writes inside keep a file open per partition instead of sorting a task's rows by
    partition first, which takes memory for all of them.  Spark sorts what goes beyond
    ``OPEN_FILES`` partitions."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, OPEN_FILES)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` to ``path``, replacing only the partitions it contains."""
    with unsorted_partitions(df.sparkSession):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(path)
        )


def replace_all(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` to ``path``, replacing everything there."""
    with unsorted_partitions(df.sparkSession):
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)


def clear_partitions(there: DataFrame, emptied: DataFrame, keys: list[str]) -> None:
    """Replace the partitions of ``there`` (rows read from a partitioned table) whose
    ``keys`` are in ``emptied`` by files without rows."""
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("_folder")
    stale = there.select(*keys, folder).join(emptied, keys, "left_semi").select("_folder").distinct().collect()
    spark = there.sparkSession
    for (path,) in stale:
        columns = spark.read.parquet(path).schema
        spark.createDataFrame([], columns).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def append_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Append ``df`` to ``path``; a wider frame adds its new columns."""
    with unsorted_partitions(df.sparkSession):
        df.write.mode("append").partitionBy(*partition_by).parquet(path)


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset whose files may carry different column sets.
    Tenant codes are text, also those that look like numbers (``007``)."""
    found = spark.read.option("mergeSchema", "true").parquet(path).schema
    text = [T.StructField(f.name, T.StringType()) if f.name == "client_code" else f for f in found]
    return spark.read.schema(T.StructType(text)).parquet(path)


def count_by(df: DataFrame, keys: list[str], name: str = "row_count") -> DataFrame:
    """Row count per key (a partial + final hash aggregate)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def publish_table(spark: SparkSession, name: str, path: str) -> None:
    """Point catalog table ``name`` at a complete snapshot folder.

    The snapshot is written in full first; only then is the table's location
    switched, so readers see either the old or the new snapshot.
    """
    quoted = f"`{name}`"
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {quoted}")
    else:
        spark.sql(f"CREATE TABLE {quoted} USING parquet LOCATION '{path}'")
