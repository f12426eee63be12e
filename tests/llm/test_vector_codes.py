"""Vector codes against an exhaustive search, on small made-up vectors."""

import numpy as np
import pytest

from tapline.llm.vector_codes import distances, nearest_entries, pick_pivots, with_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def exhaustive(vectors, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    points = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(int).reshape(len(vectors), 16, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        apart = ((points[:, :, None] - books) ** 2).sum(axis=3)
        codes = apart.argmin(axis=2)
        for part, entry in np.ndindex(*books.shape[:2]) if turn < rounds else ():
            own = points[codes[:, part] == entry, part]
            if len(own):
                books[part, entry] = own.sum(axis=0) // len(own)
    return [bytes(c).hex() for c in codes.astype(np.uint8)], apart.min(axis=2).sum(axis=1).tolist(), books


@pytest.mark.parametrize("count,size", [(300, 32), (40, 64), (1, 16)])
def test_codes_equal_an_exhaustive_search(spark, count, size):
    rng = np.random.default_rng(count)
    vectors = rng.normal(0, 0.2, (count, size)).round(2)
    vectors[count // 2:count // 2 + 20] = vectors[0]  # repeated vectors, and so ties
    df = spark.createDataFrame([(i, v.tolist(), i % 3, "old") for i, v in enumerate(vectors)], SCHEMA).repartition(5)
    coded, books = with_codes(df)
    codes, errors, expected = exhaustive(vectors, 64, 2)
    assert coded.columns == ["vec_id", "label", "code", "error"]
    assert [(r.code, r.error) for r in coded.orderBy("vec_id").collect()] == list(zip(codes, errors))
    assert (books.entries == expected).all()


def test_odd_vectors(spark):
    whole = [0.5] * 16
    rows = [(1, whole), (2, None), (3, [None] + whole[1:]), (4, [float("nan")] + whole[1:]),
            (5, [float("-inf")] + whole[1:]), (6, whole[:8]), (7, [3e38] + whole[1:]), (None, whole), (1, whole), (8, [])]
    coded, _ = with_codes(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA))
    found = sorted(((r.vec_id or 0, r.code, r.error) for r in coded.collect()), key=repr)
    assert found == [(0, "00" * 16, 0), (1, "00" * 16, 0), (1, "00" * 16, 0), (6, None, None), (7, None, None),
                     (8, None, None)]


def test_a_size_that_parts_do_not_divide(spark):
    rows = [(i, [i / 7] * 20, 0, None) for i in range(80)]
    coded, books = with_codes(spark.createDataFrame(rows, SCHEMA))
    assert books.entries.shape == (16, 64, 2) and coded.where("length(code) = 32").count() == 80


def test_no_vectors(spark):
    coded, books = with_codes(spark.createDataFrame([(1, None, 1, None)], SCHEMA))
    assert coded.count() == 0 and books.entries.size == 0


def test_pivots_skip_most_entries_without_changing_the_nearest():
    rng = np.random.default_rng(5)
    points, entries = rng.integers(-90, 90, (500, 4)), rng.integers(-90, 90, (64, 4))
    entries[40] = entries[7]
    pivots = pick_pivots(entries)
    best, error = nearest_entries(points, distances(points, pivots).astype(np.float32).astype(float), entries, pivots)
    apart = ((points[:, None] - entries) ** 2).sum(axis=2)
    assert (best == apart.argmin(axis=1)).all() and (error == apart.min(axis=1)).all()
