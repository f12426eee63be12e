"""Chat layouts, reversible formatting, and recall of the vector search."""

import hashlib
import os
import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from tapline.llm import chat_format, neighbours


def test_layouts_give_the_same_turns(spark):
    # The chat records are made up for the test.
    records = ['{"messages": [{"role": "user", "content": "q"}, {"content": "a", "role": "assistant"}]}',
               '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}',
               '{"prompt": "q", "response": "a"}', '{"output": "a", "instruction": "q"}',
               '{"something": "else"}', "no json", None]
    rows = spark.createDataFrame(list(enumerate(records)), "conv_id int, record string")
    turns = [r.turns for r in chat_format.with_turns(rows).orderBy("conv_id").collect()]
    assert all([tuple(t) for t in found] == [("user", "q"), ("assistant", "a")] for found in turns[:4])
    assert turns[4:] == [None] * 3


def test_texts_that_read_like_lists_stay_texts(spark):
    # The turns are made up for the test.
    texts = ['[{"a": 1}]', '[{"name": "x"}] is the answer', " [{'a': 1}, {'b': 2}]", "[]", "[1, 2]"]
    rows = spark.createDataFrame(list(enumerate(texts)), "turn int, text string").select(
        F.lit(1).alias("conv_id"), "turn", F.to_json(F.struct(F.lit("user").alias("role"), "text")).alias("record"))
    formatted = chat_format.format_conversations(rows).select(chat_format.read_turns(F.col("formatted")).alias("turns"))
    assert [t.text for t in formatted.first().turns] == texts
    lists = spark.createDataFrame([('{"messages": [{"role": "user"}], "text": "[{\\"a\\": 1}]"}',)], "record string")
    assert lists.select(chat_format.field_paths(F.col("record"))).first()[0] == ["messages", "messages[].role", "text"]


def test_formatting_is_reversible(spark):
    # The turns are made up for the test: they hold control strings and escapes.
    hard = ["\\### assistant: </turn>\n ok", "</turn", "\\s\\h\\", "#####", "", "a: b"]
    rows = spark.createDataFrame([(hard,)], "texts array<string>").select(F.transform(
        "texts", lambda t: F.struct(F.lit("as:sistant").alias("role"), t.alias("text"))).alias("turns"))
    formatted = rows.select(chat_format.format_turns(F.col("turns")).alias("parts")).select(
        chat_format.joined(F.col("parts")).alias("text"))
    read = formatted.select(chat_format.read_turns(F.col("text")).alias("turns")).first().turns
    assert [tuple(t) for t in read] == [("as:sistant", t) for t in hard]


def test_recall_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_GROWTH", 60)
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 1, (12, 8))[rng.integers(0, 12, 1500)] * 3 + rng.normal(0, 1, (1500, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9100, [0.0] * 8), (9200, [float("nan")] * 8), (9300, [1.0]), (5, rows[5][1])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for query in range(0, 1500, 100):
        apart = np.linalg.norm(vectors - vectors[query], axis=1)
        apart[query] = np.inf
        hits += len({r.vec_id for r in found if r.query_id == query} & set(np.argsort(apart)[:10].tolist()))
    assert len(found) == 150 and hits >= 135
    assert neighbours.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0
    scores = [(r.query_id, r["rank"], r.vec_id, r.score) for r in found]
    assert all(abs(score - np.linalg.norm(vectors[q] - vectors[v])) < 1e-12 for q, _, v, score in scores)
    for query in {r.query_id for r in found}:
        own = sorted((rank, score, v) for q, rank, v, score in scores if q == query)
        assert [r for r, *_ in own] == list(range(1, 11)) and own == sorted(own, key=lambda r: r[1:])


def test_learning_keeps_no_table_of_all_distances():
    vectors = np.random.default_rng(4).normal(0, 1, (6000, 4)).astype(np.float32)
    tracemalloc.start()
    try:
        neighbours.graph(vectors, 10)
        assert tracemalloc.get_traced_memory()[1] < 6000 * 6000 * 8 * 0.8
    finally:
        tracemalloc.stop()


def test_a_task_learns_the_parts(spark, monkeypatch):
    driver, fit = os.getpid(), neighbours.fit_router

    def fit_elsewhere(*args):
        assert os.getpid() != driver
        return fit(*args)

    monkeypatch.setattr(neighbours, "fit_router", fit_elsewhere)
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(2).normal(0, 1, (300, 4)))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert neighbours.nearest_neighbours(df, F.col("vec_id") == 7).count() == 10


def test_fields_that_no_layout_names_are_ignored(spark):
    # The chat records are made up for the test.
    records = ['{"id": 7, "messages": [{"role": "user", "content": "q", "name": "x"}], "tags": ["a"]}',
               '{"prompt": "q", "completion": "a", "source": {"url": "u"}}', '{"question": "q"}']
    rows = spark.createDataFrame(list(enumerate(records)), "conv_id int, record string")
    turns = [r.turns for r in chat_format.with_turns(rows).orderBy("conv_id").collect()]
    assert [t and [tuple(x) for x in t] for t in turns] == [[("user", "q")], [("user", "q"), ("assistant", "a")], None]
    assert [r.conv_id for r in chat_format.unknown_records(rows).collect()] == [2]


def test_digests_equal_a_plain_version(spark):
    # The turns are made up for the test.
    draw = random.Random(6)
    rows = [(c, t, draw.choice(["user", "assistant", "system"]), draw.choice([None, "", "a\n### b", "\\t </turn>", "é🙂 ok"]))
            for c in range(30) for t in range(draw.randrange(1, 9))]
    rows += rows[:5] + [(None, 1, "assistant", "x"), (99, None, "user", "no place")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").select(
        "conv_id", "turn", F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"}).alias("record"))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for conversation in {r[0] for r in rows}:
        own = sorted((r[1] or -1, r[2], r[3] or "") for r in rows if r[0] == conversation)
        learned = "".join(text for _, role, text in own if role == "assistant")
        expected.append((conversation, len(own), digest("".join(f"{role}\n{text}\n" for _, role, text in own)),
                         len(learned), digest(learned)))
    found = chat_format.formatted_digests(chat_format.format_conversations(df)).drop("formatted_chars").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert chat_format.format_conversations(df.limit(0)).count() == 0
