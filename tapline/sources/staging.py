"""Intermediate results, written to the shared checkpoint folder and read back."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from tapline.session import workspace

# Folders that this process wrote, by the table read from them.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def staged(df: DataFrame, name: str, replaces: DataFrame | None = None) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts lineage with files every executor can read, and gives the optimizer
    the measured size, so it broadcasts the table only when it is small.
    ``replaces`` is an earlier result of this function that nothing needs any
    more; its folder is removed.
    """
    spark, path = df.sparkSession, workspace(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    result = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[result] = path
    if replaces is not None and (old := _FOLDERS.pop(replaces, None)):
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(old)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return result
