"""Fixed-length training sequences made of documents that resemble each other.

Each document gets a vector of a few dimensions: the mean of its tokens'
hashed random directions. Its position along a Hilbert curve through that space
is the sort key, so neighbours on the curve are similar documents. Spark sorts
the documents by range of the key, and each range is cut into sequences of
``SEQUENCE_TOKENS`` without a gap. What remains at the end of a range is cut
into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.common import column_ddl, column_values, read_table, slices
from tabforge.llm.token_counts import read_tokenizer
from tabforge.llm.word_bpe import WordBpe, worker_bpe
from tabforge.storage import cut_lineage

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
DIMENSIONS = 3
CURVE_BITS = 16
#: Token vectors hold directions with a spread of one; means of documents stay within this.
CURVE_SPAN = 1.0


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """The place along the Hilbert curve of each row of ``cells``.

    From the coarsest bit down, each sub-cube is turned so that the curve
    enters and leaves it beside its neighbours; the turned bits in Gray code,
    interleaved, count the steps along the curve.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(len(x)):
            upper = (x[axis] >> bit) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            keys = (keys << 1) | ((x[axis] >> bit) & 1)
    return keys


@lru_cache(maxsize=2)
def _directions(vocabulary: int) -> np.ndarray:
    return np.random.default_rng(7).standard_normal((vocabulary, DIMENSIONS)).astype(np.float32)


def _curve_keys(ids: list[np.ndarray], vocabulary: int) -> np.ndarray:
    table = _directions(vocabulary)
    means = np.array([table[x].mean(axis=0) for x in ids]).reshape(-1, DIMENSIONS)
    cells = np.clip((means / CURVE_SPAN + 1) / 2, 0, 1) * ((1 << CURVE_BITS) - 1)
    return hilbert_keys(cells.astype(np.int64))


def tokenise(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, curve_key, ids) of every row: ids as little-endian numbers of
    16 bits (32 for a larger vocabulary), with the end of the document."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenised(batches):
        bpe = worker_bpe(shared.value)
        size = bpe.tokenizer.get_vocab_size()
        for batch in slices(batches):
            ids = [
                np.append(np.frombuffer(x, dtype="<u4"), END_OF_DOCUMENT).astype(_id_type(size))
                for x in bpe.encode_all([t or "" for t in column_values(batch, "text")])
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(_curve_keys(ids, size)), pa.array([x.tobytes() for x in ids], pa.binary())],
                names=["doc_id", "curve_key", "ids"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        tokenised, f"{column_ddl(docs, 'doc_id')}, curve_key long, ids binary"
    )


def _id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def _powers_of_two(n: int) -> list[int]:
    return [1 << b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1]


class _Packer:
    """Deals documents of one range to sequences, in order."""

    def __init__(self, first_sequence: int, length: int):
        self.sequence, self.length = first_sequence, length
        self.open: list[tuple] = []  # pieces of the sequence that isn't full
        self.filled = 0

    def add(self, doc_id, ids: np.ndarray):
        """Yields the pieces of every sequence that the document fills."""
        at = 0
        while at < len(ids):
            size = min(len(ids) - at, self.length - self.filled)
            self.open.append((doc_id, at, ids[at : at + size], len(ids), self.sequence, self.filled))
            at += size
            self.filled += size
            if self.filled == self.length:
                yield from self.open
                self.open, self.filled, self.sequence = [], 0, self.sequence + 1

    def close(self):
        """Yields the last pieces, in sequences of powers of two."""
        rest, self.open = self.open, []
        sizes = _powers_of_two(self.filled)
        filled = 0
        for doc_id, start, ids, total, _, _ in rest:
            at = 0
            while at < len(ids):
                size = min(len(ids) - at, sizes[0] - filled)
                yield doc_id, start + at, ids[at : at + size], total, self.sequence, filled
                at += size
                filled += size
                if filled == sizes[0]:
                    sizes.pop(0)
                    filled, self.sequence = 0, self.sequence + 1


def pack(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents, dealt to sequences of ``length`` tokens.

    Returns (doc_id, start, ids, doc_tokens, sequence_id, offset): ``ids`` holds
    the piece's token ids as little-endian unsigned 32-bit numbers, ``start``
    counts the document's tokens before it, and ``offset`` the sequence's.
    Every row of ``docs`` (doc_id, text) is packed, repeated ones too; a null
    or empty text is one token, the end of a document. Other columns are
    ignored, and an empty table gives no pieces.
    """
    tokens = cut_lineage(tokenise(docs, tokenizer), "tokens")
    kind = _id_type(WordBpe(tokenizer).tokenizer.get_vocab_size())

    def packed(batches):
        packer = _Packer(TaskContext.get().partitionId() << 32, length)
        for batch in slices(batches):
            pieces = []
            for doc_id, ids in zip(column_values(batch, "doc_id"), batch.column(2)):
                pieces += packer.add(doc_id, np.frombuffer(ids.as_buffer(), dtype=kind))
            yield as_batch(pieces, batch.schema.field(0).type)
            held = [(d, s, ids.copy(), *rest) for d, s, ids, *rest in packer.open]
            packer.open = held  # not to keep the whole batch
            id_type = batch.schema.field(0).type
        if packer.open:
            yield as_batch(list(packer.close()), id_type)

    def as_batch(pieces, id_type):
        doc_id, start, ids, total, sequence, offset = zip(*pieces) if pieces else [()] * 6
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_id, id_type), pa.array(start, pa.int64()),
             pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
             *(pa.array(x, pa.int64()) for x in (total, sequence, offset))],
            names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"],
        )

    return (
        tokens.repartitionByRange("curve_key", "doc_id")
        .sortWithinPartitions("curve_key", "doc_id")
        .mapInArrow(
            packed,
            f"{column_ddl(docs, 'doc_id')}, start long, ids binary, doc_tokens long, sequence_id long, offset long",
        )
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces with a checksum of their token ids."""
    pieces = pack(read_table(spark, data_dir, "documents"), read_tokenizer(tokenizer_dir))
    return pieces.select(
        "doc_id", "start", F.expr("octet_length(ids) DIV 4").cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )
