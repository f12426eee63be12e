"""The bronze JSON Lines log: append-only batches, read back whole.

Nulls are written explicitly, so a column that is NULL throughout a batch
still appears in its files, and timestamps keep microseconds.  The repeated
column names make the text several times as large as its values, so files are
compressed; one task reads a compressed file, so each holds a bounded number of rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapline.schemas import BRONZE_LOG_SCHEMA

# Timestamp text written to and read from the log, microseconds and offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Rows per compressed file.
ROWS_PER_FILE = 250_000


def append_json(batch: DataFrame, path: str) -> None:
    """Append a batch as JSON Lines; existing files are never rewritten."""
    (batch.write.mode("append")
     .option("ignoreNullFields", "false")
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .option("compression", "gzip")
     .option("maxRecordsPerFile", ROWS_PER_FILE)
     .json(path))


def read_json_log(spark: SparkSession, path: str,
                  schema: StructType | None = None,
                  target: StructType = BRONZE_LOG_SCHEMA) -> DataFrame:
    """Every batch of the log, repeated rows kept.

    With ``schema`` no inference pass is made.  Without it the schema is
    inferred from the files and then fitted to ``target``: known columns in
    target order and type, a column absent from every file as NULLs, then any
    further columns as text.  A log with no rows yet reads as an empty frame of ``target``.
    """
    reader = spark.read.option("timestampFormat", TIMESTAMP_FORMAT)
    if schema is not None:
        return reader.schema(schema).json(path).select(*schema.fieldNames())
    try:
        inferred = reader.option("primitivesAsString", "true").json(path)
    except AnalysisException as exc:
        if "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return spark.createDataFrame([], target)
    present = set(inferred.columns)
    cols = []
    for field in target.fields:
        if field.name in present:
            value = F.col(field.name)
            if field.dataType.simpleString() == "timestamp":
                value = F.to_timestamp(value, TIMESTAMP_FORMAT)
            cols.append(value.cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    further = [F.col(f"`{c}`") for c in inferred.columns if c not in target.fieldNames()]
    return inferred.select(*cols, *further)
