"""Byte-level BPE encoding and decoding from a table of merge ranks.

Each text is cut by a split pattern, and each piece is encoded on its own. A
piece is encoded from left to right with the longest vocabulary entry that
begins at the current byte, found for all bytes in one pass of an Aho-Corasick
automaton over the piece, its bytes read as Latin-1 characters. Two neighbours
are compatible when merging would never join bytes across their border; that
test undoes the last merges on either side, and its answers are remembered.
An incompatible entry gives way to the next shorter one, and a dead end to the
entry before it. Each byte is marked as a dead end once at most, so the work
stays linear, and the tokens are those of merging pairs by rank.

No match of the split pattern reaches over a blank that a visible character
follows, so texts are first cut there, and the tokens of frequent stretches are
looked up in a table of bounded size.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.common import column_ddl, column_values, read_table, slices

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Contractions, words, numbers and symbols with a leading blank, and white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Stretches and neighbours that a Python worker remembers, and the longest
#: stretch that it remembers.
REMEMBERED_STRETCHES = 600_000
REMEMBERED_CHARS = 48
REMEMBERED_NEIGHBOURS = 500_000
_BEFORE_WORD = re.compile(r" (?=\S)")


class _Remembered(dict):
    """A function's results, kept while there is room for more."""

    def __init__(self, compute, room: int, longest: int | None = None):
        super().__init__()
        self._compute, self._room, self._longest = compute, room, longest

    def __missing__(self, key):
        value = self._compute(key)
        if len(self) < self._room and (self._longest is None or len(key) <= self._longest):
            self[key] = value
        return value


class ByteBpe:
    """Encoder and decoder for the vocabulary ``ranks``: bytes to merge rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.pattern = regex.compile(pattern)
        if not all(bytes([b]) in ranks for b in range(256)):
            raise ValueError("the vocabulary lacks a single byte")
        self._sizes = {rank: len(token) for token, rank in ranks.items()}
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._shorter = _Remembered(self._next_shorter, len(ranks))
        self._compatible = _Remembered(lambda pair: self._stays_apart(*pair, float("inf")), REMEMBERED_NEIGHBOURS)
        self._after_blank = _Remembered(
            lambda stretch: self._encode_stretch(" " + stretch), REMEMBERED_STRETCHES, REMEMBERED_CHARS
        )
        self._automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            if self.made(rank):
                self._automaton.add_word(token.decode("latin-1"), (len(token) - 1, rank))
        self._automaton.make_automaton()

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte.

        A token that merging never makes has itself twice.
        """
        if token not in self._halves:
            whole = self.bytes_of[token]
            found = None if len(whole) == 1 else (token, token)
            for i in range(1, len(whole)):
                left, right = self.ranks.get(whole[:i]), self.ranks.get(whole[i:])
                if left is None or right is None or max(left, right) >= token:
                    continue
                if self.made(left) and self.made(right) and self._stays_apart(left, right, token):
                    found = (left, right)
                    break
            self._halves[token] = found
        return self._halves[token]

    def made(self, token: int) -> bool:
        """Whether merging the token's own bytes gives the token."""
        return self.halves(token) != (token, token)

    def _stays_apart(self, left: int, right: int, below: float) -> bool:
        """Whether no merge of a rank under ``below`` joins bytes of both tokens.

        Goes back in time: the younger of the two tokens is undone first, as
        only its half at the border existed before. A merge across the border
        counts only if it came before all merges undone so far on its path.
        """
        before = below
        while True:
            joined = self.ranks.get(self.bytes_of[left] + self.bytes_of[right])
            if joined is not None and joined < before:
                return False
            left_halves, right_halves = self.halves(left), self.halves(right)
            if left_halves is None and right_halves is None:
                return True
            # Of equal merges the left one comes first.
            if right_halves is None or left_halves is not None and left > right:
                before, left = min(before, left), left_halves[1]
            else:
                before, right = min(before, right + 1), right_halves[0]

    def _next_shorter(self, token: int) -> int | None:
        """The longest other token that ``token`` begins with."""
        whole = self.bytes_of[token]
        found = (self.ranks.get(whole[:end]) for end in range(len(whole) - 1, 0, -1))
        return next((t for t in found if t is not None and self.made(t)), None)

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens of one piece, by longest match with backtracking."""
        whole = self.ranks.get(piece)
        if whole is not None and self.made(whole):
            return [whole]
        longest: list[int | None] = [None] * len(piece)
        for end, (back, token) in self._automaton.iter(piece.decode("latin-1")):
            longest[end - back] = token  # ends only grow, so the last is the longest
        sizes, compatible = self._sizes, self._compatible
        dead: set[int] = set()
        tokens: list[int] = []
        at, token, whole = 0, longest[0], len(piece)
        while at < whole:
            end = at + sizes[token]
            if end not in dead and (not at or compatible[tokens[-1], token]):
                tokens.append(token)
                at = end
                if at < whole:
                    token = longest[at]
                continue
            token = self._shorter[token]
            while token is None:  # nothing fits here, so the token before must be shorter
                dead.add(at)
                last = tokens.pop()
                at -= sizes[last]
                token = self._shorter[last]
        return tokens

    def _encode_stretch(self, stretch: str) -> bytes:
        ids = array("i")
        for piece in self.pattern.findall(stretch):
            ids.extend(self.encode_piece(piece.encode("utf-8", "replace")))
        return ids.tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The tokens of a text, each match of the split pattern on its own."""
        first, *others = _BEFORE_WORD.split(text)
        ids = self._encode_stretch(first) + b"".join(map(self._after_blank.__getitem__, others))
        return np.frombuffer(ids, dtype=np.intc)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """The vocabulary of a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines()) if a}


@lru_cache(maxsize=2)
def _worker_bpe(content: bytes) -> ByteBpe:
    return ByteBpe(parse_ranks(content))


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, ids) of every row of ``docs`` (doc_id, text): its token ids.

    ``ranks`` is the content of a rank file. A null or empty text has no
    tokens; rows are never merged or dropped, other columns are ignored, and an
    empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encoded(batches):
        bpe = _worker_bpe(shared.value)
        for batch in slices(batches, 256):
            ids = [bpe.encode(t or "") for t in column_values(batch, "text")]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate(ids))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encoded, f"{column_ddl(docs, 'doc_id')}, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, ids, text_bytes) of every row of ``encoded`` (doc_id, ids).

    The bytes are those that the ids stand for; a null or empty list has none.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decoded(batches):
        bpe = _worker_bpe(shared.value)
        for batch in slices(batches, 256):
            column = batch.column(1)
            ends, ids = column.offsets.to_numpy() - column.offsets[0].as_py(), column.flatten().to_numpy()
            texts = [bpe.decode(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=["doc_id", "ids", "text_bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(
        decoded, f"{column_ddl(encoded, 'doc_id')}, ids array<int>, text_bytes binary"
    )


def document_encodings(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes every document and decodes it again; returns digests of both."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        ranks = file.read()
    encoded = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), ranks), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text_bytes", 256).alias("decoded_sha256"),
    )
