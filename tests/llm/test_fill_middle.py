"""Fill-in-the-middle examples against plain slicing, on small made-up texts."""

import hashlib
import re

from hypothesis import given, strategies as st
from pyspark.sql import functions as F

from tapline.llm.fill_middle import FAN, SkipList, restored, with_examples

TEXTS = [(1, "abc"), (2, ""), (3, None), (None, "no key"), (5, "é🙂\n" * 400), (5, "é🙂\n" * 400), (7, "x"),
         (8, "a <M> mark"), (9, "<P"), (10, "S>ends with <"), *((i, f"text {i} " * (i % 70)) for i in range(11, 400))]


def plain_cut(key, text):
    """The same cuts by slicing."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    first, second, cut, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or cut % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted((first % (len(text) + 1), second % (len(text) + 1)))
    p, m, s = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    return (len(text), *(("spm", a, b - a, s + p + m) if order % 100 < 20 else ("psm", a, b - a, p + s + m)))


def test_examples_equal_slicing_and_restore_the_text(spark):
    df = spark.createDataFrame([(*r, "kept") for r in TEXTS], "doc_id long, text string, form string")
    made = with_examples(df).withColumn("back", restored(F.col("example"), F.col("form")))
    assert made.columns == ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "example", "back"]
    rows = made.collect()
    assert sorted(map(repr, (tuple(r)[2:7] for r in rows))) == sorted(repr(plain_cut(*r)) for r in TEXTS)
    assert all(r.back == (r.text or "") for r in rows)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_cuts_fall_between_the_units_of_a_pattern(spark):
    df = spark.createDataFrame([(i, "one two  three four " * 60) for i in range(30)], "doc_id long, text string")
    rows = with_examples(df, unit=r"\S+\s*").where("form <> 'plain'").collect()
    ends = {0, *(m.end() for m in re.finditer(r"\S+\s*", rows[0].text))}
    assert all(r.n == 240 and {r.prefix_chars, r.prefix_chars + r.middle_chars} <= ends for r in rows)


@given(st.lists(st.sampled_from(["a", "bb ", "\n", "é🙂"]), max_size=3 * FAN * FAN), st.data())
def test_a_rank_leads_to_its_place(parts, data):
    text = "".join(parts)
    ends = [0, *(m.end() for m in re.finditer(r"\w+ ?|\W", text))]
    rank = data.draw(st.integers(0, len(ends) - 1))
    assert SkipList(text, re.compile(r"\w+ ?|\W")).place(rank) == ends[rank]
    assert SkipList(text).place(min(rank, len(text))) == min(rank, len(text))


def test_no_rows(spark):
    assert with_examples(spark.createDataFrame([], "doc_id long, text string")).count() == 0
