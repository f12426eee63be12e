"""Encoding and decoding with a SentencePiece vocabulary, by batched Viterbi in numpy.

Texts are cut into words, which no piece crosses, and every distinct word of a
batch is encoded once.  Words of equal length form a matrix of characters and
advance together, one end position at a time; the few very long ones, such as
text without spaces, advance with others about as long:

* polynomial hashes of all substrings that end there probe the sorted hashes
  of the vocabulary, which gives the candidate pieces;
* a path may be extended by a piece only where the merge rules leave the border
  between the two pieces uncrossed, and the vectorised maximum over the start
  positions is stored as the back pointer.

The border rule makes the best path the library's own segmentation for models
trained by byte-pair merging.  Characters outside the vocabulary become byte
pieces.  Decoding joins the pieces and drops the space put before the text.
"""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType

from tapline.llm.common import corpus_table
from tapline.session import ship_package

SPACE = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Encoded words remembered per Python worker, some 100 MB, and texts encoded at a time.
MAX_WORDS = 400_000
TEXTS = 500
#: Words up to this length advance with equally long ones only.
SHORT = 24
#: The rank of a merge that never happens.
LATE = np.int64(1) << 40


class PieceCoder:
    """Encodes and decodes for the vocabulary in ``model``, the bytes of a model file."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        self.pieces = [library.id_to_piece(i) for i in range(size)]
        self.byte_ids = np.zeros(256, np.int32)
        plain, self.blanks = [], {}
        for i, piece in enumerate(self.pieces):
            if library.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
            elif not (library.is_control(i) or library.is_unknown(i) or library.is_unused(i)):
                if len(piece) > 1 and not piece.strip(SPACE):
                    self.blanks[len(piece)] = i
                else:
                    plain.append(i)
        self.sizes = np.array([len(p) for p in self.pieces])
        self.is_byte = {int(i): b for b, i in enumerate(self.byte_ids)}
        # What each piece decodes to; bytes beyond ASCII have to be joined first.
        self.texts = [chr(self.is_byte[i]) if i in self.is_byte else piece.replace(SPACE, " ")
                      for i, piece in enumerate(self.pieces)]
        self.partial = np.isin(np.arange(size), self.byte_ids[128:])
        self.known = {self.pieces[i] for i in plain if len(self.pieces[i]) == 1}
        self.blanks[1] = self.pieces.index(SPACE)
        # Words end before a space, and at line ends unless the vocabulary has them.
        self.words = re.compile(" *[^ ]+| +" if "\n" in self.known else " *[^ \n]+| +|\n+")
        self.longest = max(len(self.pieces[i]) for i in plain)
        self.powers = np.cumprod(np.r_[np.uint64(1), np.full(self.longest, BASE)])
        hashes = np.array([self.hash(self.pieces[i]) for i in plain], np.uint64)
        order = np.argsort(hashes)
        self.keys, self.key_ids = hashes[order], np.array(plain, np.int64)[order]
        self.merges(plain, library)
        self.cache: dict[str, bytes] = {}  # ids as 32-bit numbers

    @staticmethod
    def hash(text: str) -> np.uint64:
        value = 0
        for c in text:
            value = (value * int(BASE) + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF
        return np.uint64(value)

    def merges(self, plain: list[int], library) -> None:
        """For each piece, the last merge that makes it and that merge's rank.

        Also every pair of pieces that can merge, as sorted keys with ranks.
        """
        size = len(self.pieces)
        ids = {self.pieces[i]: i for i in plain}
        rank = {i: int(-library.get_score(i)) for i in plain}
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.born = np.full(size, -1, np.int64)
        pairs = {}
        for text, i in ids.items():
            for k in range(1, len(text)):
                if (a := ids.get(text[:k])) is not None and (b := ids.get(text[k:])) is not None:
                    pairs[a * size + b] = rank[i]
        for text, i in ids.items():
            symbols = [ids.get(c, -1) for c in text]
            while len(symbols) > 1:
                ranks = [pairs.get(a * size + b, LATE) for a, b in zip(symbols, symbols[1:])]
                if (least := min(ranks)) == LATE:
                    break
                at = ranks.index(least)
                a, b = symbols[at:at + 2]
                symbols[at:at + 2] = [ids[self.pieces[a] + self.pieces[b]]]
            if len(text) > 1 and symbols == [i]:
                self.left[i], self.right[i], self.born[i] = a, b, rank[i]
        keys = np.array(sorted(pairs), np.int64)
        self.pair_keys = keys
        self.pair_ranks = np.array([pairs[k] for k in keys.tolist()], np.int64)

    def unmerged(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether piece ``b`` can stand after piece ``a`` (-1: nothing) in an encoding.

        The merges of both are undone from the last to the first; at no time
        may the two symbols at the border have had an earlier merge than the
        merges that took them away.
        """
        result = np.ones(len(a), bool)
        rows = np.flatnonzero(a >= 0)
        a, b = a[rows], b[rows]
        a_until = np.full(len(rows), LATE)
        b_until = a_until.copy()
        while len(rows):
            keys = a * len(self.pieces) + b
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            rank = np.where(self.pair_keys[at] == keys, self.pair_ranks[at], LATE)
            crossed = (rank < a_until) & (rank <= b_until) & (rank < LATE)
            result[rows[crossed]] = False
            a_born, b_born = self.born[a], self.born[b]
            undo_a = a_born > b_born
            go = ~crossed & ((a_born >= 0) | (b_born >= 0))
            a, a_until = np.where(undo_a, self.right[a], a), np.where(undo_a, a_born, a_until)
            b, b_until = np.where(undo_a, b, self.left[b]), np.where(undo_a, b_until, b_born)
            rows, a, b, a_until, b_until = rows[go], a[go], b[go], a_until[go], b_until[go]
        return result

    def viterbi(self, words: list[str]) -> list[bytes]:
        """Piece ids, as 32-bit numbers, of words of known characters, the longest first.

        Words advance together, and each one leaves at its end.
        """
        sizes = np.array([len(w) for w in words])
        n, length = len(words), len(words[0])
        chars = np.frombuffer("".join([w.ljust(length) for w in words]).encode("utf-32-le"), np.uint32)
        chars = chars.reshape(n, length)
        hashes = np.zeros((length + 1, n), np.uint64)
        for j in range(length):
            hashes[j + 1] = hashes[j] * BASE + chars[:, j] + np.uint64(1)
        last = np.full((length + 1, n), -1, np.int64)  # back pointers: the piece that ends here
        reached = np.zeros((length + 1, n), bool)
        reached[0] = True
        going = np.searchsorted(-sizes, -np.arange(length + 1), side="right")  # words that long
        for j in range(1, length + 1):
            first, on = max(0, j - self.longest), going[j]
            spans = hashes[j, :on] - hashes[first:j, :on] * self.powers[j - first:0:-1, None]
            at = np.minimum(np.searchsorted(self.keys, spans), len(self.keys) - 1)
            start, row = np.nonzero((self.keys[at] == spans) & reached[first:j, :on])
            piece = self.key_ids[at[start, row]]
            fits = self.unmerged(last[start + first, row], piece)
            # The score of a start position: 1 plus the piece if the path fits, else 0.
            score = np.zeros((j - first, on), np.int64)
            score[start[fits], row[fits]] = piece[fits] + 1
            best = score.max(axis=0)
            last[j, :on], reached[j, :on] = best - 1, best > 0
        ends, rows, found = sizes.copy(), np.arange(n), []
        while len(rows):
            piece = last[ends[rows], rows]
            found.append((rows, piece))
            ends[rows] -= self.sizes[piece]
            rows = rows[ends[rows] > 0]
        rows = np.concatenate([r for r, _ in found[::-1]])
        ids = np.concatenate([p for _, p in found[::-1]]).astype(np.int32)
        data = ids[np.argsort(rows, kind="stable")].tobytes()
        stops = (4 * np.cumsum(np.bincount(rows, minlength=n))).tolist()
        return [data[a:b] for a, b in zip([0, *stops], stops)]

    def learn(self, words: set[str]) -> None:
        """Encode new words into the cache: blanks, known stretches, byte pieces."""
        parts: dict[str, list] = {}
        stretches: dict[int, dict[str, None]] = {}
        whole_words: dict[str, str] = {}
        for word in words:
            body = word.lstrip(" ")
            blanks = len(word) - len(body)
            if blanks < 2 and body and self.known.issuperset(body):
                whole_words[word] = text = SPACE * blanks + body
                stretches.setdefault(len(text), {})[text] = None
                continue
            text = (SPACE + body if blanks and body else body).replace(" ", SPACE)
            parts[word] = row = [blanks - bool(blanks and body)]
            if all(c in self.known for c in text):
                row.append(text)
            else:
                for c in text:
                    if c not in self.known:
                        row.append(self.byte_ids[list(c.encode("utf-8", "replace"))].tobytes())
                    elif isinstance(row[-1], str):
                        row[-1] += c
                    else:
                        row.append(c)
            for part in row:
                if isinstance(part, str) and part:
                    stretches.setdefault(len(part), {})[part] = None
        coded: dict[str, bytes] = {}
        # Short words advance with those of their length, the few long ones with others about as long.
        together: dict[int, dict[str, None]] = {}
        for length, group in stretches.items():
            together.setdefault(length if length <= SHORT else SHORT + length.bit_length(), {}).update(group)
        for group in together.values():
            texts = sorted(group, key=len, reverse=True)
            step = max(1, 2_000_000 // (len(texts[0]) * self.longest))
            for i in range(0, len(texts), step):
                coded.update(zip(texts[i:i + step], self.viterbi(texts[i:i + step])))
        self.cache.update((word, coded[text]) for word, text in whole_words.items())
        blank = np.int32(self.blanks[1]).tobytes()
        for word, (blanks, *row) in parts.items():
            ids = b"".join([coded[p] if isinstance(p, str) else p for p in row if p])
            if blanks and ids[:4] == blank:
                blanks, ids = blanks + 1, ids[4:]  # a lone blank joins those before it
            whole, rest = divmod(blanks, max(self.blanks))
            run = [self.blanks[max(self.blanks)]] * whole + ([self.blanks[rest]] if rest else [])
            self.cache[word] = np.array(run, np.int32).tobytes() + ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        if len(texts) > TEXTS:
            return [ids for i in range(0, len(texts), TEXTS) for ids in self.encode(texts[i:i + TEXTS])]
        split = [self.words.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        if len(self.cache) > MAX_WORDS:
            self.cache.clear()
        if new := {w for words in split for w in words} - self.cache.keys():
            self.learn(new)
        get = self.cache.__getitem__
        return [np.frombuffer(b"".join(map(get, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids: the reverse of encode."""
        if not self.partial[ids].any():
            return "".join(map(self.texts.__getitem__, ids.tolist()))[1:]
        data = b"".join([bytes((self.is_byte[i],)) if i in self.is_byte else self.texts[i].encode()
                         for i in ids.tolist()])
        return data.decode("utf-8", "replace")[1:]


_CODERS: dict[int, PieceCoder] = {}


def coder(model: bytes) -> PieceCoder:
    """The coder for ``model``, kept for the next task of this Python worker."""
    key = hash(model)
    if key not in _CODERS:
        _CODERS.clear()
        _CODERS[key] = PieceCoder(model)
        gc.set_threshold(500_000, 20, 100)  # the many cached words hold no cyclic garbage
    return _CODERS[key]


def with_pieces(df: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``df`` with ``pieces`` (ids of column ``text``) and ``decoded`` (whether they give it back).

    ``model`` is the path of a SentencePiece model trained by byte-pair
    merging, read on the driver.  A null or empty text has no pieces.  The
    vocabulary's own sign for a space decodes to a space; a text is given back
    if it is equal up to that.  Rows keep their number; columns of ``df`` that
    already have these names are replaced.
    """
    ship_package(df.sparkSession)
    with open(model, "rb") as file:
        data = df.sparkSession.sparkContext.broadcast(file.read())

    kept = [c for c in df.columns if c not in ("pieces", "decoded")]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = coder(data.value)
        for batch in batches:
            for i in range(0, len(batch), TEXTS):  # small steps bound the memory of long texts
                part = batch.slice(i, TEXTS)
                texts = [t or "" for t in part[text].to_pylist()]
                ids = pieces.encode(texts)
                stops = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                whole = [pieces.decode(x) == t.replace(SPACE, " ") for x, t in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), pa.ListArray.from_arrays(
                    stops, np.concatenate(ids)), pa.array(whole)], [*kept, "pieces", "decoded"])

    schema = df.select(*(F.col(f"`{c}`") for c in kept)).schema.add(
        "pieces", ArrayType(IntegerType())).add("decoded", BooleanType())
    return df.mapInArrow(code, schema)


def piece_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Documents with their piece ids and number of pieces in place of the text.

    ``model`` defaults to piece_bpe_32k.model in the folder TOKENIZER_DIR.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = with_pieces(docs.select("doc_id", "text"), path)
    return coded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "decoded",
                        "pieces")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of every document, each decoded again to prove that nothing is lost."""
    return piece_documents(corpus_table(spark, tables_dir, "documents"))
