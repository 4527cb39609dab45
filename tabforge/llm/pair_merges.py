"""Word-level BPE encoding and decoding, with a segment tree of merges.

A piece of text starts as one symbol per byte. The leaves of a binary tree hold
the rank of every pair of neighbouring symbols, and each inner node the lowest
rank below it, so the root always names the leftmost pair of the lowest rank.
Merging that pair changes at most three leaves and the nodes above them. A piece
of n bytes thus takes n log n steps, however long it is.

The tokenizer library normalises texts and cuts them into pieces; all merging
and decoding is done here.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabforge.llm.common import column_ddl, column_values, read_table, slices

TOKENIZER_FILE = "word_bpe_49k.json"
#: Words, and pieces of words, that a Python worker remembers, and the longest in bytes.
REMEMBERED = 400_000
REMEMBERED_LENGTH = 48
#: Texts in an Arrow table, so that long ones never pile up.
TEXTS_AT_ONCE = 256
#: Rank of a pair that never merges, above all others.
_NEVER = 1 << 62


class _Remembered(dict):
    """Values computed once per key, up to a bound on keys and on their length."""

    def __init__(self, compute: Callable[[bytes | str], bytes]):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: bytes | str) -> bytes:
        value = self._compute(key)
        if len(self) < REMEMBERED and len(key) <= REMEMBERED_LENGTH:
            self[key] = value
        return value


class PairMerges:
    """Encodes and decodes texts for the content of a tokenizer file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model, vocabulary = spec["model"], spec["model"]["vocab"]
        self._tokenizer = Tokenizer.from_str(content)
        self._suffix = model["end_of_word_suffix"]
        self._id_of = vocabulary
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_of = {i: t for t, i in [*vocabulary.items(), *self._special.items()]}
        self._merge_of = {}
        for rank, (left, right) in enumerate(model["merges"]):
            joined = left.removesuffix(self._suffix) + right
            self._merge_of[vocabulary[left], vocabulary[right]] = (rank, vocabulary[joined])
        self._word_ids: dict[bytes, bytes] = _Remembered(self._encode_word)
        self._piece_ids: dict[str, bytes] = _Remembered(self._encode_piece)

    def merge(self, symbols: list[int]) -> list[int]:
        """The symbols after all merges, lowest rank first and leftmost among equals."""
        n = len(symbols)
        if n < 2:
            return symbols
        symbols, merge_of = list(symbols), self._merge_of
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        width = 1 << (n - 1).bit_length()
        # A node holds rank * width + position: the smallest is the leftmost of the lowest rank.
        tree = [_NEVER] * (2 * width)
        for i in range(n - 1):
            found = merge_of.get((symbols[i], symbols[i + 1]))
            if found:
                tree[width + i] = found[0] * width + i
        for node in range(width - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right

        def renew(i: int) -> None:
            """Ranks the pair that starts at ``i`` anew, and the nodes above it."""
            j = after[i]
            found = merge_of.get((symbols[i], symbols[j])) if j < n else None
            value, node = found[0] * width + i if found else _NEVER, width + i
            while node and tree[node] != value:
                tree[node] = value
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1

        while tree[1] != _NEVER:
            i = tree[1] % width
            j = after[i]
            symbols[i], symbols[j] = merge_of[symbols[i], symbols[j]][1], -1
            after[i], after[j] = after[j], n  # the second symbol is gone and starts no pair
            if after[i] < n:
                before[after[i]] = i
                renew(j)
            renew(i)
            if i:
                renew(before[i])
        return [s for s in symbols if s >= 0]

    def _encode_piece(self, letters: str) -> bytes:
        symbols = [*letters[:-1], letters[-1] + self._suffix]
        return array("I", self.merge([self._id_of[s] for s in symbols])).tobytes()

    def _encode_word(self, word: bytes) -> bytes:
        text = self._tokenizer.normalizer.normalize_str(word.decode("utf-8"))
        return b"".join([self._piece_ids[letters] for letters, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)])

    def _encode_plain(self, text: str) -> bytes:
        """The ids of a text without special tokens. No piece reaches over white
        space, and no character changes those beyond it."""
        words = (text.lower() if text.isascii() else text).encode("utf-8").split()
        return b"".join(map(self._word_ids.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers; the strings
        of special tokens count as those tokens."""
        ids = []
        while text:
            starts = {special: text.find(special) for special in self._special}
            here = [(at, -len(special), special) for special, at in starts.items() if at >= 0]
            if not here:
                ids.append(self._encode_plain(text))
                break
            at, _, special = min(here)
            ids += [self._encode_plain(text[:at]), self._special[special].to_bytes(4, "little")]
            text = text[at + len(special):]
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids with a blank between them, special ones included.
        The vocabulary has no rule for joining tokens into words."""
        return " ".join(map(self.token_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _worker_merges(content: str) -> PairMerges:
    return PairMerges(content)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids) of every row of ``docs`` (doc_id, text): its token ids as
    little-endian unsigned 32-bit numbers.

    ``tokenizer`` is the content of a tokenizer file. No token is added for the
    begin or end of a text. A null or empty text has no tokens; repeated rows
    are encoded each, other columns are ignored, and an empty table gives an
    empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encoded(batches):
        merges = _worker_merges(shared.value)
        for batch in slices(batches, TEXTS_AT_ONCE):
            ids = [merges.encode(t or "") for t in column_values(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encoded, f"{column_ddl(docs, 'doc_id')}, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, tokens) of every row of ``encoded`` (doc_id, ids): the tokens
    that the ids stand for, joined by blanks. Null or empty ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def decoded(batches):
        merges = _worker_merges(shared.value)
        for batch in slices(batches, TEXTS_AT_ONCE):
            texts = [merges.decode(ids or b"") for ids in column_values(batch, "ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=["doc_id", "ids", "tokens"])

    return encoded.select("doc_id", "ids").mapInArrow(
        decoded, f"{column_ddl(encoded, 'doc_id')}, ids binary, tokens string"
    )


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes every document and decodes it again; returns digests of both."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    encoded = encode_documents(read_table(spark, data_dir, "documents"), tokenizer)
    return decode_documents(encoded, tokenizer).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("tokens").cast("binary"), 256).alias("decoded_sha256"),
    )
