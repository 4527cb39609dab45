"""Tokens against merging pairs by rank, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from tabforge.llm import byte_bpe as bb
from tests.llm.rows import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def content():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bb.RANKS_FILE), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def bpe(content):
    return bb.ByteBpe(bb.parse_ranks(content))


def merged_by_rank(ranks, piece):
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        rank, i = min((ranks.get(a + b, float("inf")), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == float("inf"):
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[p] for p in parts]


def test_pieces_match_merging_by_rank(bpe):
    rng = random.Random(1)
    alphabets = [b"ab", b"theinrs", b" \n", b"-=", bytes(range(256))]
    for _ in range(1500):
        piece = bytes(rng.choices(rng.choice(alphabets), k=rng.randrange(1, 24)))
        assert bpe.encode_piece(piece) == merged_by_rank(bpe.ranks, piece)


def test_texts_match_tiktoken_and_decode_exactly(spark, content, bpe):
    rng = random.Random(2)
    texts = [*ODD_TEXTS, "x" * 30000, " " * 5000 + "y", prose(rng, 3000), "a  b \n c\n\n d ", " lead and trail "]
    library = tiktoken.Encoding("own", pat_str=bb.SPLIT_PATTERN.replace(r"\p{White_Space}", r"\s").replace(
        r"\P{White_Space}", r"\S"), mergeable_ranks=bpe.ranks, special_tokens={})
    rows = bb.decode_ids(bb.encode_texts(documents(spark, texts), content), content).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == library.encode_ordinary(text)
        assert bytes(r["text_bytes"]) == text.encode()


def test_empty_table(spark, content):
    assert bb.decode_ids(bb.encode_texts(documents(spark, []), content), content).count() == 0
