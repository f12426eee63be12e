"""Shared pieces of the streaming jobs: file sources, the changelog sink, running to completion.

Aggregating streams write in update mode: every micro-batch writes the rows
whose aggregates changed into its own ``epoch=<id>`` folder.  A retried
micro-batch overwrites exactly its own folder, so delivery is effectively
exactly-once, and readers take, per key, the row of the highest epoch.
Writes per batch grow with what changed, never with the whole result, and
``compact_changelog`` snapshots the current rows so that reads start from
the snapshot instead of the first epoch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tapline.sources.layers import is_file

EPOCH = "epoch"


def file_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a table: a folder, or a single file by its folder and name."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def changelog_writer(path: str):
    """A foreachBatch function writing each micro-batch to ``path/epoch=<id>``."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{EPOCH}={epoch_id}")
    return write


SNAPSHOTS = "_snapshots"


def _epoch_folders(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    """(epoch, committed) of the ``epoch=<n>`` folders directly under ``path``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    prefix = f"{EPOCH}="
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            found.append((int(name[len(prefix):]), fs.exists(marker)))
    return found


def _with_epoch(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructType().add(EPOCH, "long").fields[0]])


def _changes(spark: SparkSession, path: str, schema: StructType,
             upto: int | None = None) -> DataFrame:
    """Rows of the newest committed snapshot and of every epoch after it (up to ``upto``)."""
    full = _with_epoch(schema)
    log = spark.read.schema(full).parquet(path)
    if upto is not None:
        log = log.where(F.col(EPOCH) <= upto)
    snapshots = [e for e, ok in _epoch_folders(spark, f"{path}/{SNAPSHOTS}")
                 if ok and (upto is None or e <= upto)]
    if not snapshots:
        return log
    base = max(snapshots)
    snapshot = spark.read.schema(full).parquet(f"{path}/{SNAPSHOTS}").where(F.col(EPOCH) == base)
    return log.where(F.col(EPOCH) > base).unionByName(snapshot)


def _latest(log: DataFrame, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The row of the highest epoch per key; ``max_by`` is a partial aggregate."""
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]).select(
        *schema.fieldNames())


def read_changelog(spark: SparkSession, path: str, schema: StructType,
                   keys: Sequence[str]) -> DataFrame:
    """Latest row per key: the newest snapshot, then every epoch written after it."""
    return _latest(_changes(spark, path, schema), schema, keys)


def compact_changelog(spark: SparkSession, path: str, schema: StructType,
                      keys: Sequence[str]) -> int | None:
    """Snapshot the current rows at the newest committed epoch; returns that epoch.

    Later reads start from the snapshot and merge only the epochs after it,
    so reading stays proportional to the keys and the recent changes.  The
    epoch folders are left in place for a retention policy to remove.
    """
    committed = [e for e, ok in _epoch_folders(spark, path) if ok]
    if not committed:
        return None
    epoch = max(committed)
    if epoch in {e for e, _ in _epoch_folders(spark, f"{path}/{SNAPSHOTS}")}:
        return epoch
    snapshot = _latest(_changes(spark, path, schema, upto=epoch), schema, keys)
    snapshot.write.mode("errorifexists").parquet(f"{path}/{SNAPSHOTS}/{EPOCH}={epoch}")
    return epoch


def run_available(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed everything and stopped."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
