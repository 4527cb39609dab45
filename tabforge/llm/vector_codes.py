"""Short codes for vectors: every part of a vector by its nearest codebook entry.

Vectors are cut into equal parts, and each part position has a codebook that
Lloyd's algorithm refines: each round gives every part to its nearest entry and
moves the entry to the mean of its parts. Only sums per entry leave the tasks, so
a round costs one scan and a shuffle as large as the codebooks.

The nearest entry is found by walking neighbour lists. Each entry has the others
sorted by their distance from it. A search walks the list of its best entry so
far, moves to the list of any better one that it meets, and ends where the list
goes beyond twice the best distance: by the triangle inequality nothing behind that
point is as near. All numbers are whole, so results do not depend on the order of
rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.common import column_ddl, read_table, slices, with_values_per_key
from tabforge.storage import cut_lineage

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Largest size of a scaled component; squared distances then fit into 64 bits.
LARGEST = 1 << 24
VECTORS_AT_ONCE = 8192


def nearest_entries(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the entry of ``book`` nearest to each point,
    the lower index among equals. Both are whole numbers, one row each."""
    between = ((book[:, None, :] - book[None, :, :]) ** 2).sum(axis=2)
    neighbours = np.argsort(between, axis=1, kind="stable")
    between = np.take_along_axis(between, neighbours, axis=1)
    best = np.zeros(len(points), dtype=np.int64)
    distance = ((points - book[0]) ** 2).sum(axis=1)
    seen = np.zeros((len(points), len(book)), dtype=bool)
    seen[:, 0] = True
    place = np.zeros(len(points), dtype=np.int64)
    searching = np.arange(len(points))
    while len(searching):
        at, step = best[searching], place[searching]
        within = between[at, step] <= 4 * distance[searching]
        searching, entry = searching[within], neighbours[at, step][within]
        place[searching] += 1
        new = ~seen[searching, entry]
        rows, entry = searching[new], entry[new]
        seen[rows, entry] = True
        apart = ((points[rows] - book[entry]) ** 2).sum(axis=1)
        better = (apart < distance[rows]) | ((apart == distance[rows]) & (entry < best[rows]))
        rows = rows[better]
        best[rows], distance[rows], place[rows] = entry[better], apart[better], 0
        searching = searching[place[searching] < len(book)]
    return best, distance


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """The rows whose ``embedding`` is not null and holds only finite numbers."""
    odd = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v.cast("double")) == float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & ~odd)


def _scaled(column: pa.Array, parts: int, width: int | None = None) -> np.ndarray:
    """Whole-number vectors of a list column, cut into parts: rows, parts, components."""
    sizes = np.diff(column.offsets.to_numpy())
    width = width or int(sizes[0]) // parts
    if not width or (sizes != parts * width).any():
        raise ValueError(f"every vector needs the same length, a multiple of {parts}")
    scaled = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if np.abs(scaled).max() > LARGEST:
        raise ValueError(f"components may be at most {LARGEST // SCALE} in size")
    return scaled.astype(np.int64).reshape(len(sizes), parts, width)


def _refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round; entries without any part stay."""
    shared = vectors.sparkSession.sparkContext.broadcast(books)
    parts, entries, width = books.shape

    def summed(batches):
        old = shared.value
        totals, members = np.zeros_like(old), np.zeros((parts, entries), dtype=np.int64)
        for batch in slices(batches, VECTORS_AT_ONCE):
            if batch.num_rows:
                cut = _scaled(batch.column(0), parts, width)
                for p in range(parts):
                    best, _ = nearest_entries(cut[:, p], old[p])
                    np.add.at(totals[p], best, cut[:, p])
                    members[p] += np.bincount(best, minlength=entries)
        used = np.flatnonzero(members)
        if len(used):
            component = np.tile(np.arange(width), len(used))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(used, width)), pa.array(component), pa.array(totals.reshape(-1, width)[used].ravel()),
                 pa.array(np.repeat(members.ravel()[used], width))],
                names=["entry", "component", "total", "members"],
            )

    sums = vectors.select("embedding").mapInArrow(summed, "entry long, component long, total long, members long")
    new = books.reshape(-1, width).copy()
    for r in sums.groupBy("entry", "component").agg(F.sum("total").alias("total"), F.sum("members").alias("n")).collect():
        new[r["entry"], r["component"]] = r["total"] // r["n"]
    return new.reshape(books.shape)


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks for ``vectors`` (vec_id, embedding): parts, entries, components.

    Components are scaled by ``SCALE`` and rounded down. Codebooks start as the
    vectors with the smallest ids, equal ids by their vectors, null ids last;
    with fewer vectors they have fewer entries. Every vector takes part in
    every round, except those that are null or hold a null or non-finite
    component. Without vectors there are no codebooks (None).
    """
    whole = whole_vectors(vectors).select("vec_id", "embedding")
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()
    if not first:
        return None
    start = pa.array([r["embedding"] for r in first], pa.list_(pa.float64()))
    books = np.ascontiguousarray(_scaled(start, parts).transpose(1, 0, 2))
    for _ in range(rounds):
        books = _refined(whole, books)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, keep: Sequence[str] = ("vec_id",)) -> DataFrame:
    """The columns ``keep`` of ``vectors`` with ``code`` and ``error``.

    ``code`` (binary) is the entry of each part, one byte each; ``error`` the sum
    of the squared distances. Vectors that are null or hold a null or non-finite
    component are left out; repeated rows are encoded each, and an empty table
    gives an empty result.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(books)
    parts, _, width = books.shape

    def encoded(batches):
        for batch in slices(batches, VECTORS_AT_ONCE):
            if not batch.num_rows:
                continue
            cut = _scaled(batch.column(len(keep)), parts, width)
            found = [nearest_entries(cut[:, p], shared.value[p]) for p in range(parts)]
            codes = np.column_stack([best for best, _ in found]).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], pa.array([row.tobytes() for row in codes], pa.binary()),
                 pa.array(sum(distance for _, distance in found))],
                names=[*keep, "code", "error"],
            )

    columns = ", ".join(column_ddl(vectors, c) for c in keep)
    return whole_vectors(vectors).select(*keep, "embedding").mapInArrow(encoded, f"{columns}, code binary, error long")


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding and its error, also summed over its label."""
    embeddings = read_table(spark, data_dir, "embeddings")
    books = fit_codebooks(embeddings)
    if books is None:
        return spark.createDataFrame(
            [], f"{column_ddl(embeddings, 'vec_id')}, code string, error long, label_error long, codebooks_sha256 string")
    codes = cut_lineage(encode_vectors(embeddings, books, ["vec_id", "label"]), "vector-codes")
    of_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("copies"))
    return with_values_per_key(codes, of_label, "label", "copies").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(codebook_digest(books)).alias("codebooks_sha256"),
    )
