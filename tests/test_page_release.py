"""The per-run release logic of the streaming extract, driven step by step."""

from __future__ import annotations

import itertools
import json

from pyspark.sql import Row

from tapline.streaming.pages import page_release


class FakeState:
    """A stand-in for Spark's value and map state, made up for the test."""

    def __init__(self):
        self.value, self.pages, self.written = None, {}, []

    def getValueState(self, name, schema):
        return self

    getMapState = lambda self, name, key, value: self

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def keys(self):
        return iter(list(self.pages))

    def getValue(self, key):
        return self.pages[key]

    def updateValue(self, key, value):
        self.written.append(key[0])
        self.pages[key] = value

    def removeKey(self, key):
        del self.pages[key]

    def clear(self):
        self.pages.clear()


def released(state, rows, run_id=7):
    release = page_release()
    release.init(state)
    rows = [Row(run_id=run_id, page=p, body=b, n_records=None if b is None else len(json.loads(b)))
            for p, b in rows]
    out = list(release.handleInputRows((run_id,), iter(rows), None))
    assert all(r.run_id == run_id and r.body for r in out)
    return [r.page for r in out]


def body(n):
    return json.dumps([{"id": str(i)} for i in range(n)])


def test_pages_wait_for_gaps_and_release_in_order():
    state = FakeState()
    assert released(state, [(2, body(2)), (3, body(1))]) == []
    assert released(state, [(1, body(3))]) == [1, 2, 3]
    assert released(state, [(2, body(2)), (1, body(3))]) == []
    assert state.value == (4, False)


def test_empty_or_failed_page_stops_the_run():
    state = FakeState()
    assert released(state, [(1, body(1)), (3, body(1))]) == [1]
    assert released(state, [(2, "[]")]) == []
    assert state.value == (2, True) and not state.pages
    assert released(state, [(4, body(1))]) == []
    failed = FakeState()
    assert released(failed, [(1, None), (2, body(1))]) == []
    assert failed.value == (1, True) and not failed.pages


def test_pages_are_released_whenever_they_arrive():
    pages = [(n, body(1)) for n in (1, 2, 3)]
    for order in itertools.permutations(pages):
        state = FakeState()
        assert [n for page in order for n in released(state, [page])] == [1, 2, 3]


def test_a_batch_writes_only_the_pages_that_it_brings():
    state = FakeState()
    assert released(state, [(2, body(1)), (4, body(1))]) == []
    assert released(state, [(6, body(1)), (4, body(1))]) == []
    assert state.written == [2, 4, 6]
    assert released(state, [(1, body(2)), (3, body(1))]) == [1, 2, 3, 4]
    assert state.value == (5, False) and list(state.pages) == [(6,)]


def test_a_stop_may_wait_behind_a_gap():
    state = FakeState()
    assert released(state, [(3, None), (4, body(1)), (2, body(1))]) == []
    assert released(state, [(1, body(1))]) == [1, 2]
    assert state.value == (3, True) and not state.pages
