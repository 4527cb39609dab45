"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints of 64 bits are linked when at most ``MAX_DISTANCE`` bits
differ. Candidates come from anchor points. The fingerprint is cut into five
blocks, and four pairs of blocks are looked at; wherever four bits may differ,
one of these pairs differs in at most one bit. In each pair the words of a
covering code are the anchors: every pattern lies within one bit of an anchor.
A fingerprint has its home at the nearest anchor and visits every anchor within
two bits (the covering radius plus the one differing bit), so two linked
fingerprints always meet at the home of one of them, where all 64 bits are
compared.

Equal fingerprints are one row throughout. An anchor with very many homes is
dealt out to several parts, and each task returns a spanning forest of the
links it finds, never all pairs of a group.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.common import column_ddl, column_values, read_table, slices, with_plain_names, with_values_per_key
from tabforge.llm.components import connected_components
from tabforge.storage import cut_lineage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
#: First bit and length of each block of the fingerprint.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
#: Among any five blocks with four differing bits, one of these pairs holds at most one.
BLOCK_PAIRS = ((0, 1), (0, 2), (1, 2), (3, 4))
CHECK_BITS = 4
#: Homes at one anchor that one task compares, and the largest share of all
#: fingerprints that may stay in one part beyond that.
PART_HOMES = 4096
PART_SHARE = 1 / 2000
#: Comparisons made at once, which bounds memory.
BLOCK_PAIRS_AT_ONCE = 1 << 21
#: Rows of one anchor that are held before its visitors so far are compared and let go.
VISITORS_AT_ONCE = 1 << 20
#: Column that tells documents with the same id apart.
_TEXT_HASH = "_hash_of_text"
#: Odd multiplier that spreads fingerprints over the parts of an anchor.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> bytes:
    """The 64-bit SimHash of a text, as eight big-endian bytes.

    Words are split at ASCII white space and lower-cased in A-Z; every run of
    ``shingle_words`` words counts, repeats included. A text with fewer words
    counts as one run, and one without words (or a null) has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 32)
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces.tolist(), len(joined)]
    ends = ends[shingle_words - 1 :] or ends[-1:]
    digest, seed = xxhash.xxh64_digest, SEED
    hashes = np.frombuffer(
        b"".join([digest(joined[a:b], seed) for a, b in zip(starts, ends)]), dtype=np.uint8
    ).reshape(-1, 8)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)], axis=1).sum(axis=0, dtype=np.uint32)
    return np.packbits(2 * ones > len(hashes)).tobytes()


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every document, the fingerprint as a long."""
    def fingerprinted(batches):
        for batch in slices(batches):
            prints = b"".join(text_fingerprint(t, shingle_words) for t in column_values(batch, "text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.frombuffer(prints, dtype=">i8").astype(np.int64))],
                names=["doc_id", "fingerprint"],
            )

    return docs.select("doc_id", "text").mapInArrow(fingerprinted, f"{column_ddl(docs, 'doc_id')}, fingerprint long")


def _steps_to_anchors(bits: int) -> dict[int, tuple[np.ndarray, int]]:
    """Per syndrome of the code: the changes of at most two bits that lead to an
    anchor, nearest first.

    Bit i has the check value 1 + i mod 15, so each of the fifteen values
    occurs and every pattern has an anchor within one bit.
    """
    value = [1 + i % ((1 << CHECK_BITS) - 1) for i in range(bits)]
    steps: dict[int, list[int]] = {s: [] for s in range(1 << CHECK_BITS)}
    steps[0].append(0)
    for size in (1, 2):
        for flipped in combinations(range(bits), size):
            syndrome = 0
            for i in flipped:
                syndrome ^= value[i]
            steps[syndrome].append(sum(1 << i for i in flipped))
    return {s: np.array(x, dtype=np.int64) for s, x in steps.items()}


def _syndromes(patterns: np.ndarray, bits: int) -> np.ndarray:
    out = np.zeros(len(patterns), dtype=np.int64)
    for i in range(bits):
        out ^= ((patterns >> i) & 1) * (1 + i % ((1 << CHECK_BITS) - 1))
    return out


def anchor_visits(prints: np.ndarray, homes_only: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, fingerprint, whether it is at home there) for every visit."""
    values = prints.view(np.uint64)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for k, pair in enumerate(BLOCK_PAIRS):
        pattern, bits = np.zeros(len(prints), dtype=np.int64), 0
        for first, size in (BLOCKS[b] for b in pair):
            pattern |= ((values >> np.uint64(first)) & np.uint64((1 << size) - 1)).astype(np.int64) << bits
            bits += size
        syndromes = _syndromes(pattern, bits)
        for syndrome, steps in _steps_to_anchors(bits).items():
            own, steps = np.flatnonzero(syndromes == syndrome), steps[: 1 if homes_only else None]
            anchors = (pattern[own][:, None] ^ steps[None, :]) | (k << 32)
            found.append(
                (anchors.ravel(), np.repeat(prints[own], len(steps)), np.tile(np.arange(len(steps)) == 0, len(own)))
            )
    return tuple(np.concatenate(x) for x in zip(*found))


def _homes(prints: DataFrame) -> DataFrame:
    def homes(batches):
        for batch in batches:
            anchors, _, _ = anchor_visits(batch.column(0).to_numpy(), homes_only=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors)], names=["anchor"])

    return prints.mapInArrow(homes, "anchor long")


def _visits(prints: DataFrame, parts: dict[int, int]) -> DataFrame:
    """A row for each anchor that a fingerprint visits. ``parts`` says to how
    many parts a crowded anchor is dealt: a fingerprint at home is in one of
    them, a visitor in all."""
    crowded = np.array(sorted(parts), dtype=np.int64)
    counts = np.array([parts[a] for a in crowded.tolist()], dtype=np.int64)

    def visits(batches):
        for batch in slices(batches, 4096):
            anchor, own, at_home = anchor_visits(batch.column(0).to_numpy())
            n = np.ones(len(anchor), dtype=np.int64)
            if len(crowded):
                at = np.minimum(np.searchsorted(crowded, anchor), len(crowded) - 1)
                n = np.where(crowded[at] == anchor, counts[at], 1)
            part = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            anchor, own, at_home, n = (np.repeat(x, n) for x in (anchor, own, at_home, n))
            at_home &= ((own.view(np.uint64) * _SPREAD) >> np.uint64(40)).astype(np.int64) % n == part
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(part.astype(np.int32)), pa.array(own), pa.array(~at_home)],
                names=["anchor", "part", "fingerprint", "visitor"],
            )

    return prints.mapInArrow(visits, "anchor long, part int, fingerprint long, visitor boolean")


def spanning_stars(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as (u, v), one per node at most."""
    nodes, ends = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = ends[: len(u)], ends[len(u) :]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    other = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[other], nodes[label[other]]


def _near_pairs(prints: np.ndarray, first_home: np.ndarray, homes: np.ndarray, sizes: np.ndarray, max_distance: int):
    """Pairs (home, member) within ``max_distance``, for groups that each begin
    with their homes; yields them for a bounded number of comparisons at once."""
    for wide in (False, True):
        chosen = np.flatnonzero((homes * sizes > BLOCK_PAIRS_AT_ONCE) == wide)
        if wide:
            for g in chosen:
                own = prints[first_home[g] : first_home[g] + sizes[g]]
                step = max(1, BLOCK_PAIRS_AT_ONCE // len(own))
                for i in range(0, homes[g], step):
                    a = own[i : min(i + step, homes[g])]
                    x, y = np.nonzero(np.bitwise_count(a[:, None] ^ own[None, :]) <= max_distance)
                    yield a[x], own[y]
            continue
        cuts = np.cumsum((homes * sizes)[chosen]) // BLOCK_PAIRS_AT_ONCE
        for block in np.split(chosen, np.flatnonzero(np.diff(cuts)) + 1) if len(chosen) else []:
            n = homes[block] * sizes[block]
            group = np.repeat(np.arange(len(block)), n)
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            size = sizes[block][group]
            a = prints[first_home[block][group] + nth // size]
            b = prints[first_home[block][group] + nth % size]
            near = np.bitwise_count(a ^ b) <= max_distance
            yield a[near], b[near]


def _links(visits: DataFrame, max_distance: int) -> DataFrame:
    """Links between fingerprints that meet at an anchor. Rows come sorted by
    anchor with the homes first."""
    def compared(batches):
        held: list[np.ndarray] = []
        stars = [np.zeros(0, dtype=np.uint64)] * 2

        def settle(rows: np.ndarray):
            nonlocal stars
            new = np.flatnonzero(np.any(rows[1:, :2] != rows[:-1, :2], axis=1)) + 1
            first = np.concatenate([[0], new])
            sizes = np.diff(np.concatenate([first, [len(rows)]]))
            homes = np.add.reduceat(1 - rows[:, 3], first)
            prints = rows[:, 2].copy().view(np.uint64)
            use = (homes > 0) & (sizes > 1)
            for a, b in _near_pairs(prints, first[use], homes[use], sizes[use], max_distance):
                differ = a != b
                stars = spanning_stars(
                    np.concatenate([stars[0], a[differ]]), np.concatenate([stars[1], b[differ]])
                )

        for batch in batches:
            rows = np.stack([batch.column(i).cast(pa.int64()).to_numpy() for i in range(4)], axis=1)
            if not len(rows):
                continue
            last = np.flatnonzero(np.any(rows[:, :2] != rows[-1, :2], axis=1))
            cut = last[-1] + 1 if len(last) else 0
            if cut or (held and len(held[-1]) and np.any(held[-1][-1, :2] != rows[0, :2])):
                held.append(rows[:cut])
                settle(np.concatenate(held))
                held = []
            held.append(rows[cut:])
            # Once visitors arrive, all homes are known, and only they are needed later.
            if rows[-1, 3] and sum(map(len, held)) > VISITORS_AT_ONCE:
                group = np.concatenate(held)
                homes = group[group[:, 3] == 0]
                if len(group) > 2 * len(homes):
                    settle(group)
                    group = homes
                held = [group]
        if held:
            settle(np.concatenate(held))
        yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in stars], names=["u", "v"])

    return (
        visits.repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part", "visitor")
        .mapInArrow(compared, "u long, v long")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text).

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits (four at most, which the anchors cover);
    component_id is the smallest doc_id reachable over links. Null and empty
    texts have fingerprint zero and link like any other. Repeated rows give
    repeated results, an empty table none; other columns are ignored.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
    printed = cut_lineage(fingerprints(docs, shingle_words), "fingerprints")
    distinct = cut_lineage(printed.groupBy("fingerprint").agg(
        F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("copies")), "distinct-fingerprints")
    part = max(PART_HOMES, int(distinct.count() * len(BLOCK_PAIRS) * PART_SHARE))
    crowded = _homes(distinct.select("fingerprint")).groupBy("anchor").count().where(F.col("count") > part)
    parts = {r["anchor"]: -(-r["count"] // part) for r in crowded.collect()}
    components = connected_components(_links(_visits(distinct.select("fingerprint"), parts), max_distance))
    # Groups and copies may be very large, so ids are worked out per fingerprint first.
    placed = cut_lineage(distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).withColumn("component", F.coalesce("component", "fingerprint")), "fingerprint-groups")
    groups = placed.groupBy("component").agg(F.min("least").alias("component_id"), F.count(F.lit(1)).alias("members"))
    groups = with_values_per_key(placed, groups, "component", "members").select("fingerprint", "component_id", "copies")
    return with_values_per_key(printed, cut_lineage(groups, "group-ids"), "fingerprint", "copies").select(
        "doc_id", "fingerprint", "component_id")


def keep_one_of_each(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``docs`` with the document of smallest doc_id of each near-duplicate
    group, once if its row is repeated. Rows without an id all stay. Different
    documents may share an id, so a hash of the text tells them apart. Other columns
    stay, whatever their names; an empty table stays empty."""
    names, docs = docs.columns, with_plain_names(docs, "doc_id", "text")
    named = docs.where("doc_id IS NOT NULL").withColumn(_TEXT_HASH, F.xxhash64("text"))
    key = ["doc_id", _TEXT_HASH]
    groups = near_duplicates(named.select(F.struct(*key).alias("doc_id"), "text"), shingle_words, max_distance)
    first = groups.select("component_id.*").distinct()
    kept = named.join(first, key, "left_semi").dropDuplicates(key).select(*docs.columns)
    return kept.unionByName(docs.where("doc_id IS NULL")).toDF(*names)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
