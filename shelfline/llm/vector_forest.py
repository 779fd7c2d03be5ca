"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits space again and again by a random direction, at the median of
a sample; vectors close to a split go to both sides.  Vectors are compared
within the leaves, in double precision.  Trees are fitted on a bounded sample,
but every vector is in every tree.

A pair that shares several leaves is counted in the first of them only: each
vector carries its leaves' numbers, so no list of pairs is ever made.  Leaves
with more vectors than a block holds are compared block by block in separate
tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.graph import connected_components, stored

TREES, LEAF, SPILL = 10, 256, 0.02
SAMPLE = 20_000
BLOCK = 1024


class Tree:
    """Splits down to ``depth``; below what the sample can place, a split goes through the sample's middle."""

    def __init__(self, sample: np.ndarray, depth: int, seed: int):
        self.seed, self.depth, self.size = seed, depth, sample.shape[1]
        self.cuts: dict[int, float] = {}
        groups = {1: np.arange(len(sample))}
        for level in range(depth):
            direction, below = self.direction(level), {}
            values = sample @ direction
            for node, own in groups.items():
                self.cuts[node] = float(np.median(values[own]))
                for side, part in ((0, own[values[own] <= self.cuts[node]]), (1, own[values[own] > self.cuts[node]])):
                    if len(part) >= 16:
                        below[2 * node + side] = part
            groups = below
        self.middle = sample.mean(0) if len(sample) else np.zeros(self.size)

    def direction(self, level: int) -> np.ndarray:
        drawn = np.random.default_rng([self.seed, level]).normal(size=self.size)
        return drawn / np.linalg.norm(drawn)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf): each vector's leaves."""
        rows, nodes = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
        for level in range(self.depth):
            direction = self.direction(level)
            values, centre = vectors @ direction, float(self.middle @ direction)
            different, at = np.unique(nodes, return_inverse=True)
            off = values[rows] - np.array([self.cuts.get(int(n), centre) for n in different])[at]
            low, high = off <= SPILL, off > -SPILL
            rows, nodes = np.concatenate([rows[low], rows[high]]), np.concatenate([2 * nodes[low], 2 * nodes[high] + 1])
        return rows, nodes


def _unit(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have a direction (finite, not null, not zero), and these rows' unit vectors."""
    rows = [np.array(v, np.float64) if v else np.zeros(0) for v in column.to_pylist()]
    with np.errstate(over="ignore", invalid="ignore"):
        norms = np.array([np.linalg.norm(v / (np.abs(v).max() or 1)) if len(v) and np.isfinite(v).all() else 0.0 for v in rows])
    kept = np.flatnonzero(norms > 0)
    return kept, np.array([rows[k] / np.abs(rows[k]).max() / norms[k] for k in kept]) if len(kept) else np.zeros((0, 1))


def _compare(least: float):
    """Links within each block pair: (a, b, n) with n links counted for a, or b one of its partners."""
    def links(leaf: int, one: bool, ids, vectors, leaves, side):
        cosine = vectors @ vectors.T >= least
        np.fill_diagonal(cosine, False)
        if not one:
            cosine &= side[:, None] != side[None, :]
        linked = np.flatnonzero(cosine.any(1))
        if not len(linked):
            return
        cosine, ids = cosine[np.ix_(linked, linked)], ids[linked]
        first = cosine.copy()
        owned: dict[int, list[int]] = {}
        for k, row in enumerate(linked):
            for other in leaves[row]:
                if other < leaf:
                    owned.setdefault(other, []).append(k)
        for rows in owned.values():
            if len(rows) > 1:
                first[np.ix_(rows, rows)] = False
        counts = first.sum(1)
        yield ids[counts > 0], ids[counts > 0], counts[counts > 0]
        left = np.ones(len(ids), bool)
        while left.any():
            front = np.array([left.argmax()])
            left[front] = False
            while len(front):
                reached = np.flatnonzero(cosine[front].any(0) & left)
                if len(reached):
                    yield ids[front[cosine[np.ix_(front, reached)].argmax(0)]], ids[reached], np.zeros(len(reached), np.int64)
                left[reached] = False
                front = reached

    def solve(key, rows):
        ids, side = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
        vectors = np.frombuffer(b"".join(r[2] for r in rows), np.float64).reshape(len(rows), -1)
        for a, b, n in links(key[0], key[1] == key[2], ids, vectors, [r[3] for r in rows], side):
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(n.astype(np.int64))], ["a", "b", "n"])

    def run(batches):
        key, rows = None, []
        for batch in batches:
            columns = [batch.column(k).to_pylist() for k in range(7)]
            for leaf, low, high, *row in zip(*columns):
                if (leaf, low, high) != key:
                    if len(rows) > 1:
                        yield from solve(key, rows)
                    key, rows = (leaf, low, high), []
                rows.append(row)
        if len(rows) > 1:
            yield from solve(key, rows)

    return run


def vector_links(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Near-duplicates among ``vectors`` (vec_id, embedding) by cosine of at least ``least``.

    Returns a row for each row: vec_id, n_links (other vectors linked directly), component_id (smallest vec_id
    that links reach) and kept (vec_id = component_id).  Vectors that are null, zero, or hold null or
    non-finite components link with nothing.  Rows that repeat a vec_id are one vector; of different
    embeddings under one vec_id the smallest counts.  Vectors of different lengths are never compared.
    """
    spark = vectors.sparkSession
    clean = vectors.where("vec_id is not null and size(embedding) > 0 and not exists(embedding, x -> x is null)") \
        .select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")) \
        .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    clean = stored(clean, "vectors")
    edges = []
    counts = []
    for row in clean.groupBy(F.size("embedding").alias("size")).count().orderBy("size").collect():
        own = clean.where(F.size("embedding") == row["size"])
        sample = own.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
        known = _unit(sample.column("embedding").combine_chunks())[1].reshape(-1, row["size"])
        depth = max(0, int(np.ceil(np.log2(row["count"] / LEAF))))
        forest = spark.sparkContext.broadcast([Tree(known, depth, seed) for seed in range(TREES)])
        found = _tree_links(own, forest, depth, least)
        edges.append(found.where("n = 0").select("a", "b"))
        counts.append(found.where("n > 0").select("a", "n"))
    if not edges:
        return vectors.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    union = lambda frames: frames[0] if len(frames) == 1 else frames[0].unionByName(union(frames[1:]))
    linked = connected_components(union(edges))
    names = linked.groupBy("component").agg(F.min("node").alias("component_id"))
    result = stored(linked.join(names, "component").join(
        union(counts).groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n_links")), "node", "left"), "linked_vectors")
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id").join(result.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def _tree_links(vectors: DataFrame, forest, depth: int, least: float) -> DataFrame:
    def place(batches):
        for batch in batches:
            kept, unit = _unit(batch.column(1))
            if not len(kept):
                continue
            rows, leaves = zip(*(tree.leaves(unit) for tree in forest.value))
            leaves = np.concatenate([x + (k << depth + 1) for k, x in enumerate(leaves)])
            rows = np.concatenate(rows)
            order = np.argsort(rows, kind="stable")
            lists = np.split(leaves[order], np.cumsum(np.bincount(rows, minlength=len(kept)))[:-1])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(kept)), pa.array([v.tobytes() for v in unit], pa.binary()),
                pa.array(lists, pa.list_(pa.int64()))], ["vec_id", "unit", "leaves"])

    placed = stored(vectors.select("vec_id", "embedding").mapInArrow(place, "vec_id bigint, unit binary, leaves array<bigint>"), "placed")
    each = placed.select("*", F.explode("leaves").alias("leaf"))
    large = stored(each.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1"), "large_leaves")
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("vec_id"), blocks).cast("int")
    pairs = each.join(large, "leaf", "left").withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))) \
        .select("leaf", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "vec_id", "own", "unit", "leaves")
    key = ["leaf", "low", "high"]
    return stored(pairs.repartition(*key).sortWithinPartitions(*key).mapInArrow(_compare(least), "a bigint, b bigint, n bigint"), "vector_links")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all embeddings, whatever their labels."""
    return vector_links(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding"), 0.9)
