"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.llm.common import written

LINKS_AT_A_TIME = 500_000


def stars(links: pd.DataFrame) -> pd.DataFrame:
    """Each node of the links (u, v), but for the roots, with the least node that they connect it to."""
    codes, nodes = pd.factorize(pd.concat([links["u"], links["v"]], ignore_index=True), sort=True)
    a, b = codes.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        x, y = root[a], root[b]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    below = np.flatnonzero(root != np.arange(len(root)))
    return pd.DataFrame({"u": nodes[below], "v": nodes[root[below]]})


def _stars_of_parts(edges: DataFrame) -> DataFrame:
    """``edges`` with those that one task reads, some at a time, replaced by stars that connect the same nodes."""

    def shrink(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= LINKS_AT_A_TIME:
                yield stars(pd.concat(held, ignore_index=True))
                held = []
        if held:
            yield stars(pd.concat(held, ignore_index=True))

    return edges.mapInPandas(shrink, edges.schema)


def _only_stars(edges: DataFrame) -> bool:
    """Whether each node ``u`` has one ``v``, which has no other itself."""
    ends = edges.select("u", F.lit(1).alias("n")).union(edges.select("v", F.lit(0).alias("n")))
    nodes = ends.groupBy("u").agg(F.sum("n").alias("out"), F.min("n").alias("least"))
    return not nodes.agg(F.max((F.col("out") > F.col("least")))).first()[0]


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Each node ``u`` with the least of itself and its neighbours."""
    return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and root, the least node of its component, for every node but the roots.

    ``links`` has the columns a and b, numbers or strings, and should be a
    written table, as it is counted.  Tasks first connect what they can among
    ``LINKS_AT_A_TIME`` links each, which is all there is to do for that many.
    While it leaves more than stars, rounds of two steps hang each node's
    larger and then its smaller neighbours under the least one.  No step gathers
    a node's neighbours in one place.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    tasks = max(1, -(-links.count() // LINKS_AT_A_TIME))
    if tasks == 1:
        edges = written(_stars_of_parts(edges.coalesce(1)), "components")
        return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    edges = edges.coalesce(tasks)
    while True:
        edges = written(_stars_of_parts(edges).distinct(), "components")
        if _only_stars(edges):
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = both.where("v > u").join(_least_neighbour(both), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = written(_stars_of_parts(larger.where("u <> v")), "components")
        least = _least_neighbour(larger)
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = smaller.where("u <> v").union(least.select("u", F.col("m").alias("v")))
