"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.session import scratch_location


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Lineage ends there: a lost executor costs a reread, not a recomputation.
    """
    path = scratch_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b; both bigint, not null).

    Randomised contraction: every node adopts the neighbour (or itself) that
    comes first in an order drawn anew for each round, and then what that one
    adopted; edges move to the adopted nodes and loops vanish.  A constant share of the nodes goes in
    each round, whatever the shape of the graph, so the number of rounds
    grows with the logarithm of its size.  Minima are combined before each
    shuffle and no node's neighbours are gathered, so a node linked with a
    large share of all others costs no task more.  ``component`` is one of
    the component's nodes.
    """
    left = stored(edges.where("a <> b").distinct(), "edges")
    rounds = []
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(c, F.lit(len(rounds))).alias("h"), F.col(c).alias("v"))
        near = stored(both.groupBy("a").agg(F.min(order("b")).alias("m"))
                         .select(F.col("a").alias("node"), F.least("m", order("node")).getField("v").alias("to")), "adopted")
        adopted = stored(near.join(near.select(F.col("node").alias("to"), F.col("to").alias("next")), "to")
                         .select("node", F.col("next").alias("to")), "adopted")
        rounds.append(adopted)
        ends = [adopted.select(F.col("node").alias(c), F.col("to").alias(f"to_{c}")) for c in "ab"]
        left = stored(left.join(ends[0], "a").join(ends[1], "b").where("to_a <> to_b")
                      .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "edges")
    if not rounds:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds.pop().select("node", F.col("to").alias("component"))
    while rounds:
        later = found.select(F.col("node").alias("to"), "component")
        found = rounds.pop().join(later, "to", "left").select("node", F.coalesce("component", "to").alias("component"))
    return found
