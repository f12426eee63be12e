"""Line-first text cleaning with built-in SQL functions only.

Every line is judged by itself: by its symbols and repeated end marks, as a
navigation bar, and as boilerplate.  Failing lines are removed, and a document
that loses too much of its text that way is rejected, as is one that is very
short or repeats itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.common import WORD_BREAKS, corpus_table, let

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: A document is rejected if the words left have less than this share of all words' characters.
MIN_KEPT_SHARE = 0.5
WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"
#: One word in so many may carry a symbol, or doubled end marks, before a line fails.
WORDS_PER_MARK = 8
#: Separators between short entries that make a line a navigation bar.
NAVIGATION = r"(?:^|\s)[|>»•·](?=\s|$)"
#: Only lines of at most so many words are boilerplate; a longer one is a paragraph.
BOILERPLATE_WORDS = 30
BOILERPLATE = (r"(?im)^[\x20\t]*(?:all rights reserved|licensed under |released under |copyright |©|"
               r"this (?:work|file) is licensed |accept (?:all )?cookies|cookie policy|"
               r"privacy policy|terms of (?:use|service)|sign up |log in|subscribe )")
#: What a text must hold for any of its lines to fail; most texts hold none of it.
SUSPECT = r"[#*$%&<>|»•·]|[!?]{2}|" + BOILERPLATE


def text_words(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space; null has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_BREAKS), lambda w: w != "")


def line_fails(line: Column) -> Column:
    """Whether a line breaks the punctuation, navigation or boilerplate rule.

    Empty lines pass.
    """
    words = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))
    marks = F.regexp_count(line, F.lit(r"[#*$%&<>]|[!?]{2,}"))
    bars = F.regexp_count(line, F.lit(NAVIGATION))
    return ((marks > 1) & (marks * WORDS_PER_MARK > words)) | (
        (bars > 1) & (bars * WORDS_PER_MARK > words)) | (
        (words <= BOILERPLATE_WORDS) & line.rlike(BOILERPLATE))


def repeated_lines(text: Column) -> Column:
    """How many lines that hold a word equal an earlier one."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"),
                     lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def repeated_words(words: Column) -> Column:
    """How many words stand in a window of WINDOW words that the text has twice or more."""
    def covered(windows: Column) -> Column:
        # Sorted by hash, equal windows are neighbours; their places then add up to WINDOW each,
        # less where the next repeated window overlaps.
        def places(rows: Column) -> Column:
            same = lambda i, j: F.get(rows, i)["hash"].eqNullSafe(F.get(rows, j)["hash"])
            return F.array_sort(F.transform(F.filter(
                rows, lambda r, i: same(i, i - 1) | same(i, i + 1)), lambda r: r["at"]))

        ordered = F.sort_array(F.transform(
            windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return let(let(ordered, places), lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.least(
                F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)))),
            F.lit(0), lambda a, b: a + b))

    hashes = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0))),
        lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, WINDOW))))
    return let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def clean_lines(text: Column) -> Column:
    """``text`` without its failing lines; null stays null."""
    return F.when(text.rlike(SUSPECT), F.array_join(F.filter(
        F.split(text, "\n"), lambda line: ~line_fails(line)), "\n")).otherwise(text)


def with_line_rules(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with counts, the verdict ``kept`` and ``cleaned``, the text that passes.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and cleaned, replacing columns with these names.  A null
    text counts as empty, which fails for having too few words.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "cleaned"]
    measures = let(text_words(F.col(text)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(body, f"{SYMBOLS[:1]}^{SYMBOLS[1:]}+", "")).cast(
            "long").alias("n_symbols"),
        repeated_lines(F.col(text)).cast("long").alias("n_dup_lines"),
        repeated_words(words).cast("long").alias("n_repeat_words"),
        clean_lines(F.col(text)).alias("cleaned")))
    # A generator keeps the optimizer from computing the measures once per use.
    measured = df.select(*(F.col(f"`{c}`") for c in df.columns if c.lower() not in added),
                         F.inline(F.array(measures)))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.char_length(F.regexp_replace(F.coalesce("cleaned", F.lit("")), WORD_BREAKS, "")
                         ) >= MIN_KEPT_SHARE * F.col("word_chars")
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & left)


def document_line_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_line_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", F.char_length("cleaned").cast("long").alias("cleaned_chars"))
