"""From raw documents to token ids: the corpus preparation job, stage by stage.

Toxic documents go, near-duplicates are reduced to one, personal data is
replaced by pseudonyms, sources are mixed to target weights, and what remains is
encoded.  Every stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapline.llm.common import corpus_table, stored
from tapline.llm.mixture import mix_documents
from tapline.llm.pseudonyms import with_pseudonyms
from tapline.llm.sentence_pieces import piece_documents
from tapline.llm.simhash import drop_near_duplicates
from tapline.llm.toxicity import drop_toxic

#: Real corpora need a secret key here.
PSEUDONYM_KEY = "tapline"


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a lexicon learned from the table of labels doesn't find toxic."""
    return drop_toxic(docs, corpus_table(spark, tables_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def pseudonymised(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with pseudonyms for personal data."""
    return with_pseudonyms(docs, PSEUDONYM_KEY)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the proportions of the target weights, some of them repeated."""
    return mix_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of each document."""
    return piece_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", without_near_duplicates),
    ("pseudonyms", pseudonymised),
    ("mixture", mixed),
    ("pieces", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, tables_dir)
