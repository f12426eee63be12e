"""Mixing sources to target weights through a tree of budgets.

The tree has a level per grouping column, such as domain, language and source.
A token budget enters at the root and is split among the children of each node
by their weights.  A child that cannot use its part, even when its documents
are repeated for the allowed number of epochs, passes the rest to its siblings;
only what a whole subtree cannot use goes back to the level above.

Every leaf then takes a prefix of its seeded epochs: whole passes over its
documents, and of the last pass the documents that come first in an order drawn
from the seed.  The place where that prefix ends is found with sums over small
ranges of the order, so no leaf is sorted or gathered as a whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.llm.common import corpus_table, free_name, stored
from tapline.operators.ordering import with_running

LEVELS = ("domain", "lang", "source")
#: Target weights by level and value; values that aren't named weigh 1.
WEIGHTS = {"domain": {"crawl": 1.0, "curated": 2.0},
           "lang": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 2.0}}
#: Sources that are bulk web crawls; all others count as curated.
CRAWLS = ("src0",)
MAX_EPOCHS = 2
SEED = 17
#: Documents in one range of the order, on average.
RANGE_DOCUMENTS = 1000


def _weight(column: str, given: dict[str, float]) -> Column:
    if any(w <= 0 for w in given.values()):
        raise ValueError("weights must be greater than zero")
    return reduce(lambda rest, item: F.when(F.col(column) == item[0], item[1]).otherwise(rest),
                  given.items(), F.lit(1.0))


def leaf_budgets(leaves: DataFrame, levels: tuple[str, ...], weights: dict[str, dict[str, float]],
                 budget: float, epochs: float) -> DataFrame:
    """Add ``budget`` to ``leaves``, which has a row per leaf: ``levels`` and ``tokens``.

    At each node, from the root down, the children share the node's budget in
    proportion to weight, none more than ``epochs`` times its tokens.  With the
    children ordered by capacity over weight, those that fill up come first, and
    the others divide what is left.  The order is summed up by ranges, so a node
    may have any number of children.
    """
    def node(depth: int) -> Column:
        return F.xxhash64(F.lit(depth), *(F.coalesce(F.col(c).cast("string"), F.lit("\0null"))
                                          for c in levels[:depth]))

    budgets = None
    for depth, level in enumerate(levels, 1):
        children = leaves.groupBy(
            node(depth - 1).alias("above"), node(depth).alias("node"), F.col(level).alias("value")
        ).agg((F.sum("tokens") * epochs).alias("room"))
        children = children.withColumn("given", F.lit(budget)) if budgets is None else (
            children.join(budgets.select(F.col("node").alias("above"),
                                         F.col("budget").alias("given")), "above"))
        children = with_running(
            children.withColumn("weight", _weight("value", weights.get(level, {}))).withColumn(
                "fill", F.col("room") / F.col("weight")),
            [F.col("above"), F.col("fill"), F.col("node")], rooms=F.col("room"), weights=F.col("weight"))
        # Sums run over all nodes; what stood before a node's first child is taken off.
        sums = children.groupBy("above").agg(
            F.min(F.col("rooms") - F.col("room")).alias("rooms_before"), F.max("weights").alias("weights_end"))
        left = F.greatest(F.col("given") - (F.col("rooms") - F.col("room") - F.col("rooms_before")), F.lit(0.0))
        share = left / (F.col("weights_end") - F.col("weights") + F.col("weight"))
        # The first child that doesn't fill up sets the share of all after it.
        shares = children.join(sums, "above").groupBy("above").agg(F.min(F.when(
            F.col("fill") > share, F.struct("fill", "node", share.alias("share"))))["share"].alias("share"))
        budgets = children.join(shares, "above").select("node", F.coalesce(
            F.least("room", F.col("share") * F.col("weight")), "room").alias("budget"))
    return leaves.withColumn("node", node(len(levels))).join(budgets, "node").drop("node")


def select_mixture(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]],
                   key: str = "doc_id", text: str = "text", share: float = 1.0,
                   epochs: int = MAX_EPOCHS, seed: int = SEED, tokens: Column | None = None
                   ) -> DataFrame:
    """The chosen documents, once per epoch they are used in.

    ``levels`` names the tree's levels from the top and how they follow from a
    row; null is a value of its own.  The budget is ``share`` of all tokens.
    ``tokens`` counts a document's tokens; without it words are counted.  Adds
    ``epoch`` (from 0) and ``tokens``; columns with these names are replaced.
    A leaf's last document is left out rather than exceed its budget.  Documents
    without tokens come with every full pass and the part of the last one.
    Rows that repeat a key are chosen together.
    """
    spark, names = docs.sparkSession, tuple(levels)
    if tokens is None:
        tokens = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    row = F.struct(*(c.alias(n) for n, c in levels.items()))
    leaf = F.xxhash64(*(F.coalesce(c.cast("string"), F.lit("\0null")) for c in levels.values()))
    slim = stored(docs.select(F.col(key).alias("key"), row.alias("path"), leaf.alias("leaf"),
                              tokens.cast("long").alias("tokens")), "mixture-documents")
    leaves = stored(slim.groupBy("leaf").agg(
        F.first("path").alias("path"), F.sum("tokens").alias("tokens"),
        F.count("*").alias("documents")).select("leaf", "path.*", "tokens", "documents"), "mixture-leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    planned = leaf_budgets(leaves, names, weights, float(total) * share, float(epochs))
    # Passes that are used whole, and the tokens to take from the pass after them.
    passes = F.when(F.col("tokens") > 0, F.floor((F.col("budget") + 1e-6 * F.col("tokens"))
                                                 / F.col("tokens"))).otherwise(1).cast("int")
    planned = stored(planned.withColumn("passes", passes).select(
        "leaf", "passes", F.greatest(F.floor(F.col("budget") - F.col("passes") * F.col("tokens")),
                                     F.lit(0)).cast("long").alias("part"),
        F.ceil(F.col("documents") / RANGE_DOCUMENTS).alias("ranges")), "mixture-budgets")
    # Position in the order of the last pass, and the range of positions it falls in.
    place = F.xxhash64(F.lit(seed), "passes", "key")
    span = F.floor((place / F.lit(2.0 ** 64) + 0.5) * F.col("ranges")).cast("long")
    placed = slim.join(planned, "leaf").where("part > 0").select(
        "leaf", "tokens", "part", place.alias("place"), span.alias("span"))
    running = Window.partitionBy("leaf").orderBy("span")
    cut = stored(placed.groupBy("leaf", "part", "span").agg(F.sum("tokens").alias("tokens")).select(
        "leaf", "part", "span", F.sum("tokens").over(running).alias("until"), "tokens").where(
        "until > part AND until - tokens <= part").select(
        "leaf", "span", (F.col("part") - F.col("until") + F.col("tokens")).alias("room")), "mixture-cuts")
    inside = Window.partitionBy("leaf").orderBy("place")
    ends = placed.join(cut, ["leaf", "span"]).select("leaf", "place", "room", F.sum("tokens").over(
        inside).alias("until")).where("until > room").groupBy("leaf").agg(F.min("place").alias("end"))
    at, limit, size = (free_name(docs, n) for n in ("mixture_leaf", "mixture_limit", "mixture_tokens"))
    limits = stored(planned.join(ends, "leaf", "left").select(
        F.struct("passes", "part", "end").alias(limit), F.col("leaf").alias(at)), "mixture-limits")
    # Only the small table of limits meets the texts, and is broadcast if measured to be small.
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("epoch", "tokens")]
    doc = docs.select(*kept, leaf.alias(at), tokens.cast("long").alias(size))
    limit = F.col(limit)
    last = F.xxhash64(F.lit(seed), limit["passes"], F.col(key))
    more = (limit["part"] > 0) & F.coalesce(last < limit["end"], F.lit(True))
    uses = limit["passes"] + more.cast("int")
    return doc.join(limits, at).where(uses > 0).select(
        *kept, F.explode(F.sequence(F.lit(0), uses - 1)).alias("epoch"),
        F.col(size).alias("tokens"))


def corpus_levels() -> dict[str, Column]:
    """Domain, language and source of a row of documents."""
    return {"domain": F.when(F.col("source").isin(*CRAWLS), "crawl").otherwise("curated"),
            "lang": F.col("lang"), "source": F.col("source")}


def mix_documents(docs: DataFrame) -> DataFrame:
    """The corpus mixture of ``docs``, with only their own columns."""
    return select_mixture(docs, corpus_levels(), WEIGHTS).select(
        *(F.col(f"`{c}`") for c in docs.columns))


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the mixture uses, in which epoch, and their tokens."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return select_mixture(docs, corpus_levels(), WEIGHTS).select(
        "doc_id", "lang", "source", "epoch", "tokens")
