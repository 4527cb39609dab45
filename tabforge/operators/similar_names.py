"""The most similar name by shared three-character parts.

Frequent parts are shared by a large share of all pairs of names, so pairs are never
rows of a table. Both sides are cut into blocks, every block of one side meets every
block of the other, and a task that compares two blocks answers with one row per
name. Its memory depends on the size of the blocks alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.storage import cut_lineage

PART_LENGTH = 3
#: Names per block. Each known name is shuffled once for every block of asked ones.
ASKED_PER_BLOCK = 4_096
KNOWN_PER_BLOCK = 16_384
#: Pairs of names, and parts they share, that a task counts at once.
PAIRS_AT_ONCE = 1 << 20
#: Fills up names that are shorter than a part; Unicode reserves it, so that no text holds it.
_FILLER = "\U0010ffff"


def comparable(name: Column) -> Column:
    """Lower case, with single blanks and none outside."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def name_parts(names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(position of the name, part) of the distinct runs of three characters of every
    name, by name; a shorter name is its own only part. A part is its characters'
    code points of 21 bits in one number."""
    filled = [name.ljust(PART_LENGTH, _FILLER) for name in names]
    letters = np.frombuffer("".join(filled).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    name = np.repeat(np.arange(len(filled)), [len(x) for x in filled])
    part = (letters[:-2] << 42) | (letters[1:-1] << 21) | letters[2:]
    inside = name[:-2] == name[2:]
    name, part = name[:-2][inside], part[inside]
    order = np.lexsort((part, name))
    name, part = name[order], part[order]
    new = np.concatenate([[True], (name[1:] != name[:-1]) | (part[1:] != part[:-1])])
    return name[new], part[new]


def _shared_parts(hits: np.ndarray, first: np.ndarray, owner: np.ndarray, row: np.ndarray, shape: tuple[int, int]):
    """How many parts each known name (``row``) shares with each asked one: its parts
    have ``hits`` asked names each, which stand in ``owner`` from ``first`` on."""
    shared = np.zeros(shape[0] * shape[1], dtype=np.int64)
    total = np.cumsum(hits)
    cuts = np.searchsorted(total, np.arange(PAIRS_AT_ONCE, total[-1], PAIRS_AT_ONCE)) if len(total) else []
    for some in np.split(np.arange(len(hits)), cuts):
        n = hits[some]
        at = np.arange(n.sum()) + np.repeat(first[some] - (np.cumsum(n) - n), n)
        shared += np.bincount(np.repeat(row[some], n) * shape[1] + owner[at], minlength=len(shared))
    return shared.reshape(shape)


def closest(asked: pa.Table, known: pa.Table) -> pa.Table:
    """(id, match, similarity) for each row of ``asked`` that shares a part with a row of
    ``known``, both (id, name); the lowest ``match`` among equals."""
    known = known.take(pc.sort_indices(known["id"]))
    best, match = np.zeros(len(asked)), np.zeros(len(asked), dtype=np.int64)
    if len(asked) and len(known):
        owner, part = name_parts(asked["name"].to_pylist())
        sizes = np.bincount(owner, minlength=len(asked))
        order = np.argsort(part, kind="stable")
        owner, part = owner[order], part[order]
        row, other = name_parts(known["name"].to_pylist())
        other_sizes = np.bincount(row, minlength=len(known))
        first = np.searchsorted(part, other)
        hits = np.searchsorted(part, other, side="right") - first
        step = max(1, PAIRS_AT_ONCE // len(asked))
        for start in range(0, len(known), step):
            end = min(start + step, len(known))
            own = slice(*np.searchsorted(row, [start, end]))
            shared = _shared_parts(hits[own], first[own], owner, row[own] - start, (end - start, len(asked)))
            similarity = shared / (other_sizes[start:end, None] + sizes - shared)
            top = similarity.argmax(axis=0)
            value = similarity[top, np.arange(len(asked))]
            better = value > best
            best[better], match[better] = value[better], top[better] + start
    found = np.flatnonzero(best > 0)
    return pa.table({
        "id": asked["id"].take(pa.array(found)), "match": known["id"].take(pa.array(match[found])),
        "similarity": pa.array(best[found]),
    })


def _in_blocks(names: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
    """``names`` with the number of their block, once for every block of the other side."""
    return names.withColumn(own, F.pmod(F.xxhash64("name"), F.lit(blocks))).withColumn(
        other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
    )


def most_similar(asked: DataFrame, known: DataFrame) -> DataFrame:
    """(id, match, similarity) for each row of ``asked`` that shares a part with a row of ``known``.

    Both hold ``id`` and ``name``. The similarity is the number of shared parts
    divided by the number of distinct parts of both names; the lowest ``id`` wins among
    equals. Names are compared without regard to case and extra blanks. Equal names
    are searched for once. Rows without a name have no match.
    """
    asked = asked.select("id", comparable(F.col("name")).alias("name")).where(F.col("name").isNotNull())
    known = known.select("id", comparable(F.col("name")).alias("name")).where(F.col("name").isNotNull())
    left, right = (
        cut_lineage(side.groupBy("name").agg(F.min("id").alias("id")).where(F.col("id").isNotNull()), "names")
        for side in (asked, known)
    )
    a, b = 1 + left.count() // ASKED_PER_BLOCK, 1 + right.count() // KNOWN_PER_BLOCK
    keys = ("asked_block", "known_block")
    id_type, match_type = (side.schema["id"].dataType.simpleString() for side in (left, right))
    found = (
        _in_blocks(left, keys[0], a, keys[1], b).groupBy(*keys)
        .cogroup(_in_blocks(right, keys[1], b, keys[0], a).groupBy(*keys))
        .applyInArrow(closest, f"id {id_type}, match {match_type}, similarity double")
        .groupBy("id").agg(F.min(F.struct((-F.col("similarity")).alias("distance"), "match")).alias("best"))
        .select(F.col("id").alias("first"), "best.match", (-F.col("best.distance")).alias("similarity"))
    )
    first = asked.groupBy("name").agg(F.min("id").alias("first"))
    return asked.join(first, "name").join(found, "first").select("id", "match", "similarity").distinct()
