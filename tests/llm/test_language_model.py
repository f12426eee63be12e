"""Language-model scores against plain counting, on small made-up texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapline.llm.language_model import packed, unpacked, with_scores


def made_texts():
    draw = random.Random(4)
    after = {w: draw.sample("abcdefghijklmnop", 3) for w in "abcdefghijklmnop"}
    for i in range(300):
        words = [draw.choice("abcdefghijklmnop")]
        for _ in range(draw.randrange(40)):
            words.append(draw.choice(after[words[-1]]))
        yield i, " ".join(words).upper() if i % 7 == 0 else "\n".join(words)
    yield from [(300, None), (301, ""), (302, "never seen words"), (5, "a b"), (5, "a b"), (None, "b c")]


@pytest.mark.parametrize("slice_tokens", [1 << 20, 200])
def test_scores_equal_plain_counting(spark, slice_tokens):
    rows = list(made_texts())
    df = spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, text string, key string").repartition(3)
    scored, model = with_scores(df, F.col("doc_id") % 5 != 1, slice_tokens=slice_tokens)
    token_lists = [((t or "").encode().lower().split() + [b""], k is not None and k % 5 != 1) for k, t in rows]
    words = Counter(w for ws, learns in token_lists if learns for w in ws)
    pairs = Counter(p for ws, learns in token_lists if learns for p in zip([b"", *ws], ws))
    total, types = sum(words.values()), len(words)
    assert (model.tokens, model.types) == (total, types)

    def probability(a, b):
        pair, word, even = model.weights[words[a].bit_length()]
        return pair * pairs[a, b] / max(words[a], 1) + word * words[b] / total + even / (types + 1)

    expected = [(k, learns, len(ws), sum(w in words for w in ws),
                 sum(math.log10((words[w] + 0.5) / (total + 0.5 * (types + 1))) for w in ws),
                 sum(math.log10(probability(*p)) for p in zip([b"", *ws], ws)))
                for (k, _), (ws, learns) in zip(rows, token_lists)]
    order = lambda r: (r[0] is None, r[0] or 0, r[2])
    for got, want in zip(sorted(map(tuple, scored.collect()), key=order), sorted(expected, key=order), strict=True):
        assert got[:4] == want[:4] and got[4:] == pytest.approx(want[4:], abs=1e-9)
    for word in (b"a", b"", b"never"):  # what may follow a word adds up to one, the unknown word included
        even = model.weights[words[word].bit_length()][2] / (types + 1)
        assert sum(probability(word, w) for w in words) + even == pytest.approx(1)
    held_out = [r for r in expected if not r[1]]
    assert sum(r[5] for r in held_out) > sum(r[4] for r in held_out) + 100


def test_weights_are_learned_from_every_slice(spark):
    df = spark.createDataFrame(list(made_texts()), "doc_id long, text string").coalesce(1)
    many, one = (with_scores(df, F.lit(True), slice_tokens=n)[1] for n in (100, 1 << 20))
    assert many.weights == pytest.approx(one.weights, abs=1e-9)


def test_nothing_to_learn_from_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    scored, model = with_scores(df, F.lit(False))
    assert sorted(map(tuple, scored.collect())) == [(1, False, 3, 0, 0.0, 0.0), (2, False, 1, 0, 0.0, 0.0)]
    assert with_scores(df.where("doc_id > 5"), F.lit(True))[0].count() == 0


def test_packed_numbers_come_back():
    numbers = np.array([0, 1, 255, 256, 2 ** 40 + 3], np.uint64)
    assert unpacked(packed(numbers, 6), 6).tolist() == numbers.tolist()
    assert unpacked(packed(numbers[:0], 6), 6).tolist() == []
