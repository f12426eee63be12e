"""Token counts by a byte-pair encoding compiled to a finite-state transducer.

A byte-pair encoding has a useful property: the encoding of every prefix of a
piece is fixed, and a token may follow another exactly when encoding the two
together gives the two back.  So the tokens of a piece can be counted in one
pass over its bytes.  A state of the transducer holds every vocabulary entry
that is still being spelled, with the token before it; a transition carries
how many tokens the byte adds to the count (less than zero when a longer token
replaces several shorter ones).  Transitions are compiled when first taken.

Long texts are cut into chunks.  A chunk maps the state it is entered in (the
text still open at its start) to the state it leaves (the text open at its
end) and the tokens emitted between.  Such maps compose associatively, so they
are combined pairwise, as in a parallel prefix scan.
"""

from __future__ import annotations

import gc
import json
import os
from collections.abc import Iterator
from math import inf

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.common import corpus_table
from tapline.session import ship_package

#: How byte-level encodings split text into pieces before merging (a published pattern).
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A piece never continues from other text into white space, so these runs are encoded apart.
RUNS = regex.compile(r"\s*[^\s]+|\s+")
CHUNK = 1 << 16
#: Compiled states and remembered runs per Python worker, about 200 MB together.
MAX_STATES = 200_000
MAX_RUNS = 500_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class State(dict):
    """Transitions by byte: the next state and the tokens that the byte adds."""

    __slots__ = ("machine", "open")

    def __init__(self, machine: "Transducer", open_tokens: tuple) -> None:
        self.machine, self.open = machine, open_tokens

    def __missing__(self, byte: int) -> tuple["State", int]:
        self[byte] = step = self.machine.compile(self.open, byte)
        return step


class Transducer:
    """Counts the tokens of texts for the byte-level vocabulary in ``spec``, a tokenizer's JSON."""

    def __init__(self, spec: str) -> None:
        model = json.loads(spec)
        symbols = byte_symbols()
        vocab = model["model"]["vocab"]
        self.special = [t["content"] for t in model.get("added_tokens", [])]
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = vocab[left], vocab[right]
            self.rank[pair] = rank
            self.parts.setdefault(vocab[left + right], (*pair, rank))
        # The vocabulary as a tree: children by byte, and the token that ends at each node.
        self.children: list[dict[int, int]] = [{}]
        self.token: list[int | None] = [None]
        for text, token in vocab.items():
            if text in self.special or (len(text) > 1 and token not in self.parts):
                continue
            at = 0
            for c in text:
                if (byte := symbols[c]) not in self.children[at]:
                    self.children[at][byte] = len(self.token)
                    self.children.append({})
                    self.token.append(None)
                at = self.children[at][byte]
            self.token[at] = token
        self.runs: dict[str, int] = {}
        self.forget()

    def forget(self) -> None:
        """Drop the compiled states, which bounds their memory."""
        self.states: dict[tuple, State] = {}
        self.start = self.state(((0, None, 0),))

    def state(self, open_tokens: tuple) -> State:
        """The state with these open tokens: node of the tree, token before, count before."""
        if (state := self.states.get(open_tokens)) is None:
            state = self.states[open_tokens] = State(self, open_tokens)
        return state

    def follows(self, a: int | None, b: int) -> bool:
        """Whether encoding token ``a`` and token ``b`` together gives the two back.

        Undo the merges of both from the last to the first.  At no time may
        the two symbols at the border have had a merge that came before each
        of them was merged further; of equal merges the leftmost comes first.
        """
        if a is None:
            return True
        a_until = b_until = inf
        while True:
            rank = self.rank.get((a, b), inf)
            if rank < a_until and rank <= b_until:
                return False
            a_parts, b_parts = self.parts.get(a), self.parts.get(b)
            if a_parts is None and b_parts is None:
                return True
            if b_parts is None or (a_parts is not None and a_parts[2] > b_parts[2]):
                a, a_until = a_parts[1], a_parts[2]
            else:
                b, b_until = b_parts[0], b_parts[2]

    def compile(self, open_tokens: tuple, byte: int) -> tuple[State, int]:
        """The transition for ``byte``: exactly one open token can end with it."""
        grown, last, added = [], None, 0
        for node, before, count in open_tokens:
            if (node := self.children[node].get(byte)) is not None:
                if self.children[node]:
                    grown.append((node, before, count))
                if last is None and (token := self.token[node]) is not None and (
                        self.follows(before, token)):
                    last, added = token, count + 1
        kept = [(node, before, count - added) for node, before, count in grown]
        return self.state((*kept, (0, last, 0))), added

    def count_run(self, text: str) -> int:
        """Tokens of a run that no piece crosses, remembered for the next time."""
        total = 0
        for piece in PIECES.findall(text):
            state = self.start
            for byte in piece.encode("utf-8", "replace"):
                state, added = state[byte]
                total += added
        if len(self.states) > MAX_STATES:
            self.forget()
        if len(self.runs) > MAX_RUNS:
            self.runs.clear()
        if len(text) < 64:
            self.runs[text] = total
        return total

    def count_runs(self, runs: list[str]) -> int:
        known = self.runs.get
        return sum(n if (n := known(run)) is not None else self.count_run(run) for run in runs)

    def chunk_map(self, chunk: str) -> tuple[str, int | None, str]:
        """Text open at the start, tokens emitted between, text open at the end.

        Without a border inside, the whole chunk stays open and the count is None.
        """
        runs = RUNS.findall(chunk)
        if len(runs) < 3:
            return chunk, None, ""
        return runs[0], self.count_runs(runs[1:-1]), runs[-1]

    def compose(self, a: tuple, b: tuple) -> tuple[str, int | None, str]:
        if a[1] is None and b[1] is None:
            return self.chunk_map(a[0] + b[0])
        if a[1] is None:
            head = self.chunk_map(a[0] + b[0])
            return (head[0], b[1], b[2]) if head[1] is None else (
                head[0], head[1] + self.count_runs([head[2]]) + b[1], b[2])
        tail = self.chunk_map(a[2] + b[0])
        if b[1] is None:
            return (a[0], a[1], tail[0]) if tail[1] is None else (
                a[0], a[1] + self.count_runs([tail[0]]) + tail[1], tail[2])
        return a[0], a[1] + self.count_runs(RUNS.findall(a[2] + b[0])) + b[1], b[2]

    def count(self, text: str) -> int:
        """Tokens of a whole text; strings of special tokens count as one token each."""
        for special in self.special:
            if special in text:
                parts = text.split(special)
                return len(parts) - 1 + sum(map(self.count, parts))
        if len(text) <= CHUNK:
            return self.count_runs(RUNS.findall(text))
        maps = [self.chunk_map(text[i:i + CHUNK]) for i in range(0, len(text), CHUNK)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i]
                    for i in range(0, len(maps), 2)]
        head, between, tail = maps[0]
        return self.count_runs(RUNS.findall(head)) + (between or 0) + self.count_runs(
            RUNS.findall(tail))


_MACHINES: dict[int, Transducer] = {}


def machine(spec: str) -> Transducer:
    """The transducer for ``spec``, kept for the next task of this Python worker."""
    key = hash(spec)
    if key not in _MACHINES:
        _MACHINES.clear()
        _MACHINES[key] = Transducer(spec)
        gc.set_threshold(500_000, 20, 100)  # the many states hold no cyclic garbage
    return _MACHINES[key]


def with_token_counts(df: DataFrame, tokenizer: str, text: str = "text",
                      name: str = "n_tokens") -> DataFrame:
    """``df`` with the number of tokens of column ``text``; null counts as empty.

    ``tokenizer`` is the path of a byte-level vocabulary in JSON, read on the
    driver.  Rows keep their order and number, repeated ones included; a
    column of ``df`` that is already called ``name`` is replaced.
    """
    ship_package(df.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        spec = df.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = machine(spec.value)
        for texts in batches:
            yield pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    return df.withColumn(name, tokens(F.col(text)))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Per document its size in bytes, its tokens, and whether they exceed ``limit``.

    ``tokenizer`` defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = with_token_counts(docs, path)
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
