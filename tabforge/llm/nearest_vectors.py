"""Exact nearest vectors by inner product, by best-first search of a metric tree.

Inner products become distances by one more coordinate, which gives all vectors
the same length: the largest product is then the smallest distance.

Every vector belongs to the node with the nearest centre. A node is cut into rings
by distance from that centre, and a ring holds one page of vectors (more only if
very many are equally far away). Inside a page small balls keep their radius and
each member's distance to the ball's centre. There are at most ``NODES`` nodes of
``RINGS`` rings, so their centres and bounds fit into every task; from about a
billion different vectors on, pages grow beyond ``PAGE_ROWS``.

A query visits its most promising page first, then the next few, then all others
that can still matter: the triangle inequality tells from the stored distances
which pages, balls and members cannot reach the score of its k-th best so far.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.llm.common import read_table, slices
from tabforge.storage import cut_lineage

NEIGHBOURS = 10
SCALE = 1024
NODES = 4096
RINGS = 64
PAGE_ROWS = 4096
#: Places in a query's order of rings at which a new turn of visits begins.
TURNS = (0, 1, 8)
#: Queries that one copy of a page may meet.
QUERY_BLOCK = 1 << 20
#: Distances held at a time while queries are sent to pages.
ROUTED_AT_ONCE = 1 << 21
QUERY_EVERY = 100
#: Relative slack for bounds in floating point.
SLACK = 1e-6


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector): components times ``SCALE``, rounded down. Vectors that
    are null or hold a null or non-finite component are left out."""
    x = F.col("embedding")
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v.cast("double")) == float("inf")))
    scaled = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE))
    return embeddings.where(x.isNotNull() & ~odd & F.col("vec_id").isNotNull()).select("vec_id", scaled.alias("vector"))


def _first_copies(vectors: DataFrame, k: int) -> DataFrame:
    """Rows that can be among the ``k`` best of some query: of equal vectors, those
    with the ``k`` + 1 smallest ids, as equal scores rank by id."""
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    return vectors.withColumn("copy", F.dense_rank().over(by_id)).where(F.col("copy") <= k + 1).drop("copy")


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """Rows of a list column; missing last components are zero."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy().astype(np.float64)
    if (sizes == dimensions).all():
        return flat.reshape(len(sizes), dimensions)
    out = np.zeros((len(sizes), dimensions))
    out[np.arange(dimensions) < sizes[:, None]] = flat
    return out


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the coordinate that makes them all as long as the longest."""
    rest = np.sqrt(np.maximum(longest - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, rest])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1)[None, :] - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


def _best_score(whole, distance: np.ndarray) -> np.ndarray:
    """The largest inner product at no less than ``distance`` from a query, whose
    squared length and that of the longest vector add up to ``whole``."""
    return (whole - np.maximum(distance, 0) ** 2) / 2 + SLACK * (whole + 1)


class _Page:
    """Vectors in balls around some of them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        self.ids, self.vectors, self.longest = ids, vectors, longest
        lifted = _lifted(vectors, longest)
        self.centres = lifted[:: max(1, int(len(ids) ** 0.5))]
        apart = _distances(lifted, self.centres)
        self.ball = apart.argmin(axis=1)
        self.to_centre = apart[np.arange(len(ids)), self.ball]
        self.radius = np.zeros(len(self.centres))
        np.maximum.at(self.radius, self.ball, self.to_centre)

    def search(self, query_id: int, query: np.ndarray, to_centres: np.ndarray, least: float, k: int):
        """(ids, scores) of the k best members that score ``least`` or more."""
        whole = (query**2).sum() + self.longest
        first = self.ball == (to_centres - self.radius).argmin()
        ids, scores = self._scored(first, query_id, query)
        if len(scores) >= k:
            least = max(least, np.partition(scores, -k)[-k])
        balls = _best_score(whole, to_centres - self.radius) >= least
        gap = np.abs(to_centres[self.ball] - self.to_centre)
        rest = ~first & balls[self.ball] & (_best_score(whole, gap) >= least)
        more_ids, more_scores = self._scored(rest, query_id, query)
        ids, scores = np.concatenate([ids, more_ids]), np.concatenate([scores, more_scores])
        ids, scores = ids[scores >= least], scores[scores >= least]
        best = np.lexsort((ids, -scores))[:k]
        return ids[best], scores[best]

    def _scored(self, chosen: np.ndarray, query_id: int, query: np.ndarray):
        chosen = np.flatnonzero(chosen & (self.ids != query_id))
        return self.ids[chosen], self.vectors[chosen] @ query


def _search(visits: DataFrame, dimensions: int, longest: float, k: int) -> DataFrame:
    """Searches pages. Rows come sorted by page, the members before the queries."""
    def searched(batches):
        page_of, members, page = None, [], None
        for batch in batches:
            number, block, query, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            vectors, least = _matrix(batch.column(4), dimensions), batch.column(5).to_numpy()
            change = (number[1:] != number[:-1]) | (block[1:] != block[:-1]) | (query[1:] != query[:-1])
            cuts = [0, *(np.flatnonzero(change) + 1), len(ids)]
            found = []
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                if (number[a], block[a]) != page_of:
                    page_of, members, page = (number[a], block[a]), [], None
                if not query[a]:
                    members.append((ids[a:b], vectors[a:b]))
                    continue
                if page is None and members:
                    page, members = _Page(*(np.concatenate(x) for x in zip(*members)), longest), []
                if page is None:
                    continue
                lifted = np.column_stack([vectors[a:b], np.zeros(b - a)])
                for i, apart in enumerate(_distances(lifted, page.centres), a):
                    near, scores = page.search(ids[i], vectors[i], apart, least[i], k)
                    found.append((np.full(len(near), ids[i]), near, scores.astype(np.int64)))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in zip(*found)], names=["query_id", "vec_id", "score"]
                )

    return (
        visits.repartition("page", "block").sortWithinPartitions("page", "block", "is_query")
        .mapInArrow(searched, "query_id long, vec_id long, score long")
    )


@dataclass(frozen=True)
class Tree:
    """The upper levels of the tree; ``members`` has every vector with its node and
    its distance from the node's centre.

    Ring r belongs to node ``node[r]``, starts at ``start[r]``, holds distances from
    ``nearest[r]`` to ``farthest[r]`` and has ``pages[r]`` pages.
    """

    members: DataFrame
    dimensions: int
    longest: float
    centres: np.ndarray
    start: np.ndarray
    node: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    pages: np.ndarray

    def paged(self, blocks: int) -> DataFrame:
        """Every vector with the number of its page, once for each block of queries."""
        start, pages = self.start, self.pages
        first = np.cumsum(pages) - pages

        def numbered(batches):
            for batch in batches:
                ring = _ring(start, batch.column(2).to_numpy(), batch.column(3).to_numpy())
                mixed = batch.column(0).to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
                page = first[ring] + mixed.astype(np.int64) % pages[ring]
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(page)], names=["vec_id", "vector", "page"])

        rows = self.members.mapInArrow(numbered, "vec_id long, vector array<long>, page long")
        block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
        return rows.select("page", block.alias("block"), F.lit(False).alias("is_query"), "vec_id", "vector",
                           F.lit(0.0).alias("least"))

    def visits(self, asked: DataFrame, turn: int, blocks: int) -> DataFrame:
        """Each query (vec_id, vector, least) once for every page that it visits in
        this turn: its next rings, the most promising first, unless they cannot hold
        a score of ``least``."""
        dimensions, longest, centres, node = self.dimensions, self.longest, self.centres, self.node
        nearest, farthest, pages = self.nearest, self.farthest, self.pages
        first = np.cumsum(pages) - pages
        places = slice(TURNS[turn], TURNS[turn + 1] if turn + 1 < len(TURNS) else None)

        def sent(batches):
            for batch in slices(batches, max(1, ROUTED_AT_ONCE // len(node))):
                queries, least = _matrix(batch.column(1), dimensions), batch.column(2).to_numpy()
                whole = (queries**2).sum(axis=1)[:, None] + longest
                # Whole numbers, so every turn finds the same distances and order.
                apart = np.sqrt(whole - 2 * queries @ centres[:, :-1].T)[:, node]
                gap = np.maximum(np.maximum(apart - farthest, nearest - apart), 0)
                wanted = _best_score(whole, gap) >= least[:, None]
                ring = np.lexsort((apart, gap), axis=1)[:, places]
                query, place = np.nonzero(np.take_along_axis(wanted, ring, axis=1))
                ring = ring[query, place]
                query, ring = np.repeat(query, pages[ring]), np.repeat(ring, pages[ring])
                new = np.r_[True, (query[1:] != query[:-1]) | (ring[1:] != ring[:-1])][: len(ring)]
                at = np.arange(len(ring))
                page = first[ring] + at - np.maximum.accumulate(np.where(new, at, 0))
                for a in range(0, len(page), PAGE_ROWS):
                    rows = pa.array(query[a : a + PAGE_ROWS])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(page[a : a + PAGE_ROWS]), *(batch.column(c).take(rows) for c in range(3))],
                        names=["page", "vec_id", "vector", "least"],
                    )

        rows = asked.select("vec_id", "vector", "least").mapInArrow(
            sent, "page long, vec_id long, vector array<long>, least double")
        return rows.select("page", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"),
                           F.lit(True).alias("is_query"), "vec_id", "vector", "least")


def _ring(start: np.ndarray, node: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Rings of vectors by node and distance, as a share of the largest possible one."""
    return np.searchsorted(start, node + share, side="right") - 1


def grow_tree(vectors: DataFrame, dimensions: int, longest: float, rows: int) -> Tree:
    """The tree over ``rows`` vectors (vec_id, vector). Centres are chosen by a hash of
    the id, so crowded regions get more of them."""
    nodes = min(NODES, -(-rows // PAGE_ROWS))
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(nodes).select("vector").collect()
    chosen = _matrix(pa.array([r["vector"] for r in chosen], pa.list_(pa.int64())), dimensions)
    centres = _lifted(np.unique(chosen, axis=0), longest)
    # Two vectors are at most twice the longest one's length apart.
    reach = 4 * math.sqrt(longest) + 1

    def placed(batches):
        for batch in slices(batches):
            apart = _distances(_lifted(_matrix(batch.column(1), dimensions), longest), centres)
            node = apart.argmin(axis=1)
            share = apart[np.arange(len(node)), node] / reach
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(node), pa.array(share)], names=["vec_id", "vector", "node", "share"])

    members = cut_lineage(
        vectors.mapInArrow(placed, "vec_id long, vector array<long>, node long, share double"), "tree")
    steps = [i / RINGS for i in range(1, RINGS)]
    spread = members.groupBy("node").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("share", steps, 1000).alias("cuts"))
    start = []
    for r in spread.collect():
        rings = min(RINGS, -(-r["n"] // PAGE_ROWS))
        start += [r["node"], *(r["node"] + r["cuts"][i * RINGS // rings - 1] for i in range(1, rings))]
    start = np.unique(np.array(start, dtype=np.float64))

    def in_rings(batches):
        for batch in batches:
            share = batch.column(1)
            ring = _ring(start, batch.column(0).to_numpy(), share.to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(ring), share], names=["ring", "share"])

    sizes = members.select("node", "share").mapInArrow(in_rings, "ring long, share double").groupBy("ring").agg(
        F.min("share"), F.max("share"), F.count(F.lit(1))).collect()
    nearest, farthest, pages = np.full(len(start), np.inf), np.full(len(start), -np.inf), np.zeros(len(start), np.int64)
    for ring, least, most, n in sizes:
        # Pages may hold twice their size before an uneven ring is dealt out by id.
        nearest[ring], farthest[ring], pages[ring] = least * reach, most * reach, max(1, n // PAGE_ROWS)
    return Tree(members, dimensions, longest, centres, start, start.astype(np.int64), nearest, farthest, pages)


def _top(found: DataFrame, k: int) -> DataFrame:
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def _with_least(queries: DataFrame, found: DataFrame | None, k: int) -> DataFrame:
    """Queries with the score of their k-th best so far, which others must reach."""
    if found is None:
        return queries.withColumn("least", F.lit(float("-inf")))
    bound = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))
    least = F.coalesce(F.col("bound").cast("double"), F.lit(float("-inf")))
    return queries.join(bound, "vec_id", "left").select("vec_id", "vector", least.alias("least"))


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` the ``k``
    rows of ``embeddings`` (both vec_id, embedding) with the largest inner
    product of their whole-number vectors, equal scores by smaller vec_id.

    A query's own id is no candidate. A repeated query is asked once, with its
    smallest vector if they differ; repeated candidates rank each. Vectors that
    are null or hold a null or non-finite component take no part; a shorter
    vector counts as filled up with zeros. An empty table gives an empty
    result; other columns are ignored. Scores are exact below 2^53.
    """
    spark = embeddings.sparkSession
    vectors = cut_lineage(_first_copies(whole_vectors(embeddings), k), "vectors")
    asked_once = whole_vectors(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    queries = cut_lineage(asked_once, "queries")
    square = F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v)
    measures = (F.count(F.lit(1)), F.max(F.size("vector")), F.max(square))
    rows, size, longest = vectors.agg(*measures).first()
    n_queries, query_size, _ = queries.agg(*measures).first()
    if not rows or not n_queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    tree = grow_tree(vectors, max(1, size, query_size), longest, rows)
    blocks = -(-n_queries // QUERY_BLOCK)
    pages, found = tree.paged(blocks), None
    turns = [t for t, start in enumerate(TURNS) if start < len(tree.node)]
    for turn in turns:
        visits = tree.visits(_with_least(queries, found, k), turn, blocks)
        more = _search(pages.unionByName(visits), tree.dimensions, longest, k)
        found = _top(more if found is None else found.drop("rank").unionByName(more), k)
        if turn != turns[-1]:
            found = cut_lineage(found, "nearest-so-far")
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors of every hundredth one, among all."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest(embeddings, embeddings.where(F.col("vec_id") % QUERY_EVERY == 0))
