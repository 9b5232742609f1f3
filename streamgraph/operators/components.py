"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgraph.session import fresh_folder
from streamgraph.streaming.state import BatchTables


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``links(a, b)``; the component is its smallest node.

    Alternates two steps that replace links by shorter ones (large-star and small-star,
    Kiveris et al., 2014) until every node points at the smallest of its component. Each
    step takes minima before it joins, so a node with very many links costs no more than
    its share of rows, and a long chain takes a number of steps that grows with the
    logarithm of its length. Each step is written below the session's checkpoint folder and
    the one before it deleted. Null nodes and links of a node to itself are ignored.
    """
    steps = BatchTables(links.sparkSession, fresh_folder(links.sparkSession, "components"))
    stars = steps.write(0, _ordered(links.select(F.col("a").alias("node"), F.col("b").alias("component"))))
    before, number = None, 0
    while (now := _fingerprint(stars)) != before:
        before, number = now, number + 1
        stars = steps.write(number, _small_star(_large_star(stars)))
        steps.drop_older_than(number)
    roots = stars.select(F.col("component").alias("node")).distinct().withColumn("component", F.col("node"))
    return stars.unionByName(roots)


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    larger, smaller = F.greatest("node", "component"), F.least("node", "component")
    return links.filter("node <> component").select(larger.alias("node"), smaller.alias("component")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one."""
    both = links.unionByName(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
    least = both.groupBy("node").agg(F.least("node", F.min("component")).alias("least"))
    larger = both.filter("component > node").join(least, "node")
    return larger.select(F.col("component").alias("node"), F.col("least").alias("component")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("component").alias("least"))
    others = links.join(least, "node").filter("component <> least").select(F.col("component").alias("node"), F.col("least").alias("component"))
    return others.unionByName(least.select("node", F.col("least").alias("component"))).distinct()
