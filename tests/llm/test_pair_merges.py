"""Merging by segment tree against the tokenizer library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabforge.llm import pair_merges
from tests.llm.rows import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], pair_merges.TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def made_up_texts():
    """Prose, special strings, odd white space, one very long word and random characters."""
    rng = random.Random(5)
    ranges = [(1, 300), (32, 127), (0x300, 0x3400), (0x10000, 0x11000)]
    noise = ["".join(chr(rng.randrange(*rng.choice(ranges))) for _ in range(25)) for _ in range(300)]
    special = ["a <|endoftext|> b<|startoftext|>", "<|endoftext|><|endoftext|>x", "<|endoftext|x|>", "e<|endoftext|>́"]
    return [*ODD_TEXTS, *special, "x\x85y\xa0z　w ", "ab" * 20_000, *noise, *(prose(rng, 300) for _ in range(20))]


def test_ids_and_text_match_the_library(spark, scratch, tokenizer):
    texts, library = made_up_texts(), Tokenizer.from_str(tokenizer)
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    rows = pair_merges.document_tokens(spark, scratch, os.environ["TOKENIZER_DIR"]).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for r in rows:
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert tuple(r)[1:] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                                hashlib.sha256(decoded.encode()).hexdigest())


def test_merges_take_the_leftmost_of_the_lowest_rank(tokenizer):
    merges, rng = pair_merges.PairMerges(tokenizer), random.Random(6)

    def plain(symbols):
        while True:
            ranked = [(*merges._merge_of[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges._merge_of]
            if not ranked:
                return symbols
            rank = min(r for r, _, _ in ranked)
            _, new, i = next(x for x in ranked if x[0] == rank)
            symbols = [*symbols[:i], new, *symbols[i + 2:]]

    for length in [0, 1, 2, 3, *range(4, 60)]:
        symbols = [merges._id_of[rng.choice("aehint")] for _ in range(length)]
        assert merges.merge(symbols) == plain(symbols)


def test_empty_table_and_null_ids(spark, tokenizer):
    docs = documents(spark, ["a"])
    assert pair_merges.encode_documents(docs.limit(0), tokenizer).count() == 0
    none = spark.createDataFrame([(1, None)], "doc_id long, ids binary")
    assert [tuple(r) for r in pair_merges.decode_documents(none, tokenizer).select("doc_id", "tokens").collect()] == [(1, "")]
