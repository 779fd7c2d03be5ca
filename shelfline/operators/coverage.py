"""How much of the category tree each pull run covered.

A refresh run pulls leaf categories in tree order until it stops; this
report tells, per run, how many leaves of the tree serving that run it
listed intact, listed but had to drop, and did not list at all, plus the
listings it made for categories that are not leaves of that tree.  The
serving tree is the newest valid tree reply fetched at or before the
run's first page, else the oldest valid one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.operators.listings import listing_status, page_facts
from shelfline.operators.taxonomy import tree_nodes, valid_trees
from shelfline.operators.variant import raw


def serving_trees(trees: DataFrame, pages: DataFrame) -> DataFrame:
    """(run_id, tree_run_id): the valid tree serving each run (one row per run)."""
    valid = valid_trees(trees).select(F.col("run_id").alias("tree_run_id"), "fetched_at")
    runs = pages.groupBy("run_id").agg(F.min("fetched_at").alias("fetched_at"))
    # runs and tree replies in time order (a tree fetched at the same instant comes first);
    # each run takes the latest tree before it.  One row per run or tree reply.
    events = valid.select("fetched_at", F.lit(0).alias("kind"), "tree_run_id", F.lit(None).cast("bigint").alias("run_id")) \
        .unionByName(runs.select("fetched_at", F.lit(1).alias("kind"), F.lit(None).cast("bigint").alias("tree_run_id"),
                                 "run_id"))
    filled = events.withColumn("serving", F.last("tree_run_id", ignorenulls=True).over(
        Window.orderBy("fetched_at", "kind").rowsBetween(Window.unboundedPreceding, 0)))
    oldest = valid.agg(F.min_by("tree_run_id", F.struct("fetched_at", "tree_run_id"))).first()[0]
    return filled.where(F.col("kind") == 1).select(
        "run_id", F.coalesce(F.col("serving"), F.lit(oldest).cast("bigint")).alias("tree_run_id"))


def listing_coverage(trees: DataFrame, pages: DataFrame) -> DataFrame:
    serving = serving_trees(trees, pages)
    nodes = tree_nodes(valid_trees(trees))
    leaves = nodes.where(raw(F.col("node"), "children").isNull()).select(
        "tree_run_id", F.try_variant_get("node", "$.id", "string").alias("category_id")) \
        .where(F.col("category_id").isNotNull()).distinct()
    leaf_counts = leaves.groupBy("tree_run_id").agg(F.count(F.lit(1)).alias("leaves"))
    status = listing_status(page_facts(pages)).select("run_id", "category_id", "intact")
    marked = status.join(serving, "run_id").join(leaves.withColumn("is_leaf", F.lit(True)),
                                                 ["tree_run_id", "category_id"], "left")
    per_run = marked.groupBy("run_id", "tree_run_id").agg(
        F.sum((F.col("is_leaf").isNotNull() & F.col("intact")).cast("bigint")).alias("intact"),
        F.sum((F.col("is_leaf").isNotNull() & ~F.col("intact")).cast("bigint")).alias("dropped"),
        F.sum(F.col("is_leaf").isNull().cast("bigint")).alias("outside_tree"))
    return per_run.join(leaf_counts, "tree_run_id", "left").select(
        "run_id", "tree_run_id", F.coalesce("leaves", F.lit(0)).cast("bigint").alias("leaves"), "intact", "dropped",
        (F.coalesce("leaves", F.lit(0)) - F.col("intact") - F.col("dropped")).cast("bigint").alias("not_listed"),
        "outside_tree")
