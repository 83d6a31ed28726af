"""Connected components of a graph given as a table of links, without a driver-side graph.

Each round hangs every node's larger neighbours, and then its smaller ones, on the
smallest node it knows (large-star and small-star steps). Paths at least halve with
each round, so a few rounds are enough even for long chains, and none is needed once
every node hangs on the smallest of its component. The links of each round are
written to the shared checkpoint folder: lineage stays short and a lost executor
costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canicule.llm.storage import stored


def star(links: DataFrame, larger: bool) -> DataFrame:
    """One step over ``links`` (a > b): neighbours move to the smallest node among them and the centre.

    Both directions are grouped with a partial minimum first and joined back, so a
    node with very many neighbours never gathers them in one place.
    """
    if larger:
        pairs = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        pairs = links
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    joined = pairs.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    return moved.where("a > b")


def settled(links: DataFrame) -> bool:
    """Whether every node of ``links`` (a > b, distinct) hangs on one other, which hangs on none."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    return ends.groupBy("node").agg((F.sum("up") + F.max("down")).alias("ties"), F.max("up").alias("up")).where("up = 1 and ties > 1").count() == 0


def local_roots(n: int, links: list[tuple[int, int]]) -> list[int]:
    """The smallest number that ``links`` connect with each of the numbers below ``n``."""
    root = list(range(n))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(x) for x in range(n)]


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node that some link (``a``, ``b``) names.

    Links may come in either direction and more than once; links of a node to
    itself and links with a null end are ignored.
    """
    current = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    current = stored(current.distinct(), "links")
    while not settled(current):
        current = stored(star(star(current, larger=True), larger=False).distinct(), "links")
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
