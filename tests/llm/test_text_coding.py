"""Token counts and SentencePiece ids against the tokenizers' own libraries."""

import os
import random

import pytest
import sentencepiece
import tokenizers

from tapline.llm import sentence_pieces, token_counts

PARTS = ["a", "the", "'s", "'re", "'", "\n", " ", "  ", "\t", "\x1c", "\x85", "é", "漢字", "😀", "1",
         "!", "<|endoftext|>", "\x00", "aaaa", "====", "\r\n", "ing", "ß", "▁", "<0x0A>", " " * 19]


def texts(count):
    rng = random.Random(5)
    made = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 30))) for _ in range(count)]
    return ["", " ", "word", "x" * 5000, *made]


def folder_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("chunk", [7, 1 << 16])
def test_token_counts_equal_the_library(monkeypatch, chunk):
    monkeypatch.setattr(token_counts, "CHUNK", chunk)
    path = folder_file("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        counter = token_counts.Transducer(file.read())
    library = tokenizers.Tokenizer.from_file(path)
    for text in texts(800):
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), text


def test_pieces_equal_the_library_and_decode():
    path = folder_file("piece_bpe_32k.model")
    with open(path, "rb") as file:
        coder = sentence_pieces.PieceCoder(file.read())
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    given = texts(800)
    for text, ids in zip(given, coder.encode(given)):
        assert ids.tolist() == library.encode(text), text
        assert coder.decode(ids) == text.replace("▁", " ")


def test_columns_for_null_empty_and_repeated_rows(spark):
    rows = spark.createDataFrame([(1, None, 9), (2, "", 9), (3, "a b", 9), (3, "a b", 9)],
                                 "doc_id long, text string, n_tokens int")
    counted = token_counts.with_token_counts(rows, folder_file("byte_bpe_50k.json"))
    assert sorted(r.n_tokens for r in counted.collect()) == [0, 0, 2, 2]
    coded = sentence_pieces.with_pieces(rows, folder_file("piece_bpe_32k.model"))
    assert sorted(len(r.pieces) for r in coded.collect()) == [0, 0, 2, 2]
    assert coded.where("decoded").count() == 4
    assert coded.limit(0).count() == 0
