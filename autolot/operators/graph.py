"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolot.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge; the component is its smallest reachable node.

    `edges` has two columns of one orderable type; direction, repeats, loops and rows
    with nulls don't matter. Each round links a node's greater neighbours, then its
    smaller ones, to the smallest neighbour, so that a chain of n nodes needs in the order
    of log n rounds. Rounds go on until no link changes. Minima are combined before the
    shuffle and each round is written out.
    """
    checkpoint_dir(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    links = edges.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct().checkpoint()
    state = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if now == state:
            return links.select("node", F.col("to").alias("component")).unionAll(links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())
        state = now
        both = links.unionAll(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = both.join(least, "node").filter("to > node").select(F.col("to").alias("node"), F.col("low").alias("to")).distinct()
        lowest = larger.groupBy("node").agg(F.min("to").alias("low"))
        smaller = larger.join(lowest, "node").filter("to != low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        links = smaller.unionAll(lowest.select("node", F.col("low").alias("to"))).distinct().checkpoint()
