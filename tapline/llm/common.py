"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.sources.staging import staged as stored
from tapline.sources.tables import table_path

#: Word characters are all but the six ASCII white-space characters.
WORD_BREAKS = r"[\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A corpus table (documents, labels, embeddings, conversations)."""
    return spark.read.parquet(table_path(tables_dir, name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once per row.

    A column used inside a higher-order function is otherwise evaluated again
    for every element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
