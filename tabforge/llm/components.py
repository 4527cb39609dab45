"""Connected components of a graph held as a DataFrame of links.

Alternates two star operations until nothing changes: every node links its
larger neighbours, then its smaller ones, to the smallest node it knows. Each
step is one aggregate for the minimum and one join, so a node with very many
links is pre-aggregated and its join partition can be split. Links are written
to the shared checkpoint folder after every round, so a lost executor costs
one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.storage import cut_lineage


def _linked_to_least(directed: DataFrame) -> DataFrame:
    """For links (u, v), each v linked to the least of u and u's partners."""
    least = directed.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    stars = directed.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = least.select("u", F.col("m").alias("v"))
    return stars.unionByName(own).where("u > v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (u, v), where component is
    the smallest node reachable. Nodes must be comparable; links with a null
    end or equal ends add nothing, repeated links count once, and an empty
    table gives an empty result."""
    links = cut_lineage(
        links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links"
    )
    shape = _shape(links)
    while shape[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(both.groupBy("u").agg(F.min("v").alias("m")), "u").where("v > u")
        large = large.select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        links = cut_lineage(_linked_to_least(large), "links")
        before, shape = shape, _shape(links)
        if before == shape:
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def _shape(links: DataFrame) -> tuple:
    """Changes whenever a round changes any link."""
    row = links.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("v", "u"))
    ).first()
    return tuple(row)
