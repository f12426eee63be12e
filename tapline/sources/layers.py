"""Parquet layers (flat and partitioned), the layer loader and the CSV sample export.

Overwrites go through Spark's job commit: task output stays in a staging
folder until the job commits, so a failed write leaves no partial files that
a reader would pick up.  Partitioned writes ask adaptive execution to
rebalance rows by the partition keys, which splits a hot partition value
over several tasks instead of one.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapline.session import session_setting

# Rows per output file, so files stay a manageable size at any scale.
MAX_RECORDS_PER_FILE = 5_000_000

# Shuffled bytes that one task of a partitioned write takes.  The task sorts its rows
# by the partition keys, and in memory they take many times these compressed bytes.
PARTITIONED_TASK_BYTES = "16m"


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Replace the whole folder with ``df`` as Parquet."""
    df.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path)


def overwrite_partitioned(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Replace the whole layer with ``df``, one folder level per key, in order.

    The overwrite is static (the whole layer), whatever the session's
    partition overwrite mode.
    """
    with session_setting(df.sparkSession, "spark.sql.adaptive.advisoryPartitionSizeInBytes",
                         PARTITIONED_TASK_BYTES):
        (df.hint("rebalance", *keys)
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "static")
         .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
         .partitionBy(*keys)
         .parquet(path))


@dataclass
class LayerScan:
    """A loaded layer; ``missing`` is true when its path does not exist."""

    df: DataFrame
    missing: bool


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the path's own file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a file (not a folder) on its own file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def scan_layer(spark: SparkSession, path: str, schema: StructType,
               columns: Sequence[str] | None = None) -> LayerScan:
    """Load a Parquet layer, flat or partitioned, with its known schema.

    Partition columns take their type from ``schema``, so values such as '12'
    stay text and a column that is empty in every partition is still a typed
    column; an empty partition value reads as NULL.  A path that does not
    exist gives no rows and ``missing``; any other read error is raised.
    """
    order = list(columns) if columns else schema.fieldNames()
    if not path_exists(spark, path):
        return LayerScan(spark.createDataFrame([], schema).select(*order), True)
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return LayerScan(spark.createDataFrame([], schema).select(*order), True)
        raise
    return LayerScan(df.select(*order), False)


# CSV options that keep values exact: quotes doubled, spaces kept, and NULL
# (an empty field) told apart from the empty string (a quoted empty field).
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def export_csv(spark: SparkSession, df: DataFrame, folder: str, name: str) -> str:
    """Write a bounded result (a sample or a report) as the one CSV file ``folder/name``.

    Only for small results: they are coalesced to a single task so that the
    file comes out whole, then moved to its final name.  An existing file of
    that name is replaced; the staging folder is this call's own and removed.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}")
    fs = target.getFileSystem(conf)
    staging = f"{folder.rstrip('/')}/_staging_{uuid.uuid4().hex}"
    df.coalesce(1).write.mode("errorifexists").options(**CSV_OPTIONS).csv(staging)
    src_dir = jvm.org.apache.hadoop.fs.Path(staging)
    parts = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")]
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(
        parts[0], target, options)
    fs.delete(src_dir, True)
    return target.toString()


# Reading marks NULL with a value no text holds, so that only an unquoted
# empty field reads as NULL and a quoted one as the empty string.
CSV_READ_NULL = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV written by ``export_csv``: NULL and the empty string stay apart."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("nullValue", CSV_READ_NULL).option("multiLine", "true").csv(path))


# Versioned tables: every rewrite goes to the next ``v=<n>`` folder and readers
# take the highest committed one, so a table can be rebuilt from itself
# without overwriting the files it reads, and a failed rewrite leaves the
# previous version current.  Old versions are kept.

VERSION_PREFIX = "v="


def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    """(version, committed) for every version folder under ``path``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX) and name[2:].isdigit():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            found.append((int(name[2:]), fs.exists(marker)))
    return found


def current_version(spark: SparkSession, path: str) -> int | None:
    """Highest committed version of the table at ``path``; None before the first."""
    committed = [v for v, ok in _versions(spark, path) if ok]
    return max(committed) if committed else None


def read_current(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The current version of a versioned table, or None when it has none yet."""
    version = current_version(spark, path)
    if version is None:
        return None
    return spark.read.schema(schema).parquet(f"{path}/{VERSION_PREFIX}{version}")


def write_next_version(df: DataFrame, path: str) -> int:
    """Write ``df`` as the next version of the table at ``path``; returns its number.

    The number follows every existing folder, committed or not, so a version
    left by a failed write is never reused or removed.
    """
    existing = [v for v, _ in _versions(df.sparkSession, path)]
    version = max(existing, default=0) + 1
    (df.write.mode("errorifexists").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .parquet(f"{path}/{VERSION_PREFIX}{version}"))
    return version
