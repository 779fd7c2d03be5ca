"""The category tree: flattening, validation, closure and comparison.

A tree reply is one JSON document ``{"categories": [node]}`` where a
node is ``{"id", "name", "path", "children"?: [node]}`` of any depth.
Flattening is a recursive CTE over VARIANT values: each level explodes
its parent's ``children`` and carries the array of sibling positions from
the root, so sorting by that array gives the depth-first pre-order.

A tree is a single document, so its node count is bounded by one reply;
the pre-order numbering over the nodes of one tree is therefore a window
over a bounded set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.scalars import FEED_SITE, strip_one_home_prefix
from shelfline.operators.variant import json_value, raw

TAXONOMY_COLUMNS = ["index", "category_id", "name", "path"]

_FLATTEN_SQL = """
WITH RECURSIVE nodes(tree_run_id, node, ord, parent_ord, depth) AS (
  SELECT r.tree_run_id, e.value, array(e.pos), CAST(NULL AS ARRAY<INT>), 0
  FROM {replies} r, LATERAL posexplode(try_variant_get(r.categories, '$', 'array<variant>')) e(pos, value)
  UNION ALL
  SELECT n.tree_run_id, c.value, concat(n.ord, array(c.pos)), n.ord, n.depth + 1
  FROM nodes n, LATERAL posexplode(try_variant_get(n.node, '$.children', 'array<variant>')) c(pos, value)
)
SELECT tree_run_id, node, ord, parent_ord, depth FROM nodes
"""


def valid_trees(tree_replies: DataFrame) -> DataFrame:
    """Tree replies whose body is JSON with a categories array (``categories`` as variant)."""
    doc = json_value("body")
    cats = F.try_variant_get(doc, "$.categories", "array<variant>")
    return tree_replies.select("run_id", "fetched_at", F.when(cats.isNotNull(), F.variant_get(doc, "$.categories", "variant"))
                               .alias("categories")).where(F.col("categories").isNotNull())


def newest_tree(tree_replies: DataFrame) -> DataFrame:
    """The valid reply with the greatest fetched_at, then run_id (at most one row)."""
    trees = valid_trees(tree_replies)
    latest = trees.agg(F.max_by(F.struct("fetched_at", "run_id"), F.struct("fetched_at", "run_id")).alias("k"))
    return trees.join(latest.select(F.col("k.fetched_at").alias("fetched_at"), F.col("k.run_id").alias("run_id")),
                      ["fetched_at", "run_id"], "left_semi")


def tree_nodes(trees: DataFrame) -> DataFrame:
    """All nodes of the given valid trees: tree_run_id, node (variant), ord, parent_ord, depth.

    Trees may be of any depth and size, so the session's limits on recursive queries are lifted.
    """
    spark = trees.sparkSession
    for limit in ("spark.sql.cteRecursionLevelLimit", "spark.sql.cteRecursionRowLimit"):
        spark.conf.set(limit, "-1")
    return spark.sql(_FLATTEN_SQL, replies=trees.select(F.col("run_id").alias("tree_run_id"), "categories"))


def numbered_nodes(tree_replies: DataFrame) -> DataFrame:
    """Nodes of the newest valid tree with pre-order ``index`` and node fields."""
    nodes = tree_nodes(newest_tree(tree_replies))
    idx = (F.row_number().over(Window.orderBy("ord")) - 1).cast("bigint")
    return nodes.select(
        idx.alias("index"),
        F.try_variant_get("node", "$.id", "string").alias("category_id"),
        F.try_variant_get("node", "$.name", "string").alias("name"),
        F.try_variant_get("node", "$.path", "string").alias("path"),
        "node", "ord", "parent_ord", "depth",
    )


def load_taxonomy(tree_replies: DataFrame) -> DataFrame:
    """One row per node of the newest valid tree, in depth-first pre-order."""
    return numbered_nodes(tree_replies).select(*TAXONOMY_COLUMNS)


def leaf_categories(tree_replies: DataFrame) -> DataFrame:
    """Nodes without a children key (an empty children array is not a leaf)."""
    return numbered_nodes(tree_replies).where(raw(F.col("node"), "children").isNull()).select(*TAXONOMY_COLUMNS)


def order_categories(taxonomy: DataFrame, order: str = "length") -> DataFrame:
    """Categories shortest id first (then index), or by index descending; with a 1-based position."""
    if order == "length":
        keys = [F.length("category_id").asc_nulls_first(), F.col("index").asc()]
    elif order == "reverse":
        keys = [F.col("index").desc()]
    else:
        raise ValueError(f"unknown order {order!r}")
    pos = F.row_number().over(Window.orderBy(*keys)).cast("int")
    return taxonomy.select(pos.alias("position"), "index", "category_id")


def category_ancestors(tree_replies: DataFrame) -> DataFrame:
    """Closure of the tree: each node with itself and every ancestor, and the distance."""
    nodes = numbered_nodes(tree_replies)
    by_ord = nodes.select(F.col("ord").alias("a_ord"), F.col("index").alias("ancestor_index"),
                          F.col("category_id").alias("ancestor_id"))
    # prefixes of a node's ord are the ords of its ancestors
    pairs = nodes.select(
        F.col("index").alias("node_index"), "ord",
        F.explode(F.sequence(F.lit(1), F.size("ord"))).alias("len"),
    ).select("node_index", F.slice("ord", 1, F.col("len")).alias("a_ord"),
             (F.size("ord") - F.col("len")).cast("int").alias("distance"))
    return pairs.join(by_ord, "a_ord").select("node_index", "ancestor_index", "ancestor_id", "distance")


def taxonomy_violations(tree_replies: DataFrame) -> DataFrame:
    """Node-level checks of the newest valid tree."""
    nodes = numbered_nodes(tree_replies)
    parents = nodes.select(F.col("ord").alias("parent_ord"), F.col("category_id").alias("p_id"),
                           F.col("path").alias("p_path"))
    counts = nodes.where(F.col("category_id").isNotNull()).groupBy("category_id").agg(F.count(F.lit(1)).alias("n"))
    j = nodes.join(parents, "parent_ord", "left").join(counts, "category_id", "left")
    is_root = F.col("parent_ord").isNull()
    expected_path = F.when(is_root, F.col("name")).otherwise(F.concat(F.col("p_path"), F.lit("/"), F.col("name")))
    node = F.col("node")
    checks = {
        "duplicate_id": F.coalesce(F.col("n") > 1, F.lit(False)),
        "bad_path": ~F.coalesce(F.col("path") == expected_path, F.lit(False)),
        "bad_id_prefix": ~is_root & ~F.coalesce(F.col("category_id").startswith(F.concat(F.col("p_id"), F.lit("_"))), F.lit(False)),
        "empty_children": F.coalesce(F.array_size(F.try_variant_get(node, "$.children", "array<variant>")) == 0, F.lit(False)),
        "missing_field": F.col("category_id").isNull() | F.col("name").isNull() | F.col("path").isNull(),
    }
    flagged = j.select("index", "category_id", F.array_compact(F.array(
        *[F.when(cond, F.lit(name)) for name, cond in checks.items()])).alias("v"))
    return flagged.select("index", "category_id", F.explode("v").alias("violation"))


def taxonomy_diff(tree_replies: DataFrame) -> DataFrame:
    """Each valid tree compared with the previous valid one: added, removed, renamed, moved ids."""
    trees = valid_trees(tree_replies)
    seq = trees.select("run_id", "fetched_at").withColumn(
        "prev_run_id", F.lag("run_id").over(Window.orderBy("fetched_at", "run_id")))
    nodes = tree_nodes(trees).select(
        "tree_run_id", "ord",
        F.try_variant_get("node", "$.id", "string").alias("category_id"),
        F.try_variant_get("node", "$.name", "string").alias("name"),
        F.try_variant_get("node", "$.path", "string").alias("path"),
    ).where(F.col("category_id").isNotNull())
    # a repeated id is represented by its first node in pre-order
    firsts = nodes.groupBy("tree_run_id", "category_id").agg(
        F.min_by(F.struct("name", "path"), F.col("ord")).alias("n"))
    firsts = firsts.select("tree_run_id", "category_id", F.col("n.name").alias("name"), F.col("n.path").alias("path"))
    pairs = seq.where(F.col("prev_run_id").isNotNull())
    new = firsts.join(pairs.select(F.col("run_id").alias("tree_run_id"), "prev_run_id"), "tree_run_id") \
        .select(F.col("tree_run_id").alias("run_id"), "prev_run_id", "category_id",
                F.col("name").alias("new_name"), F.col("path").alias("new_path"))
    old = firsts.join(pairs.select("run_id", F.col("prev_run_id").alias("tree_run_id")), "tree_run_id") \
        .select("run_id", "category_id", F.col("name").alias("old_name"), F.col("path").alias("old_path"))
    both = new.drop("prev_run_id").withColumn("_in_new", F.lit(True)).join(
        old.withColumn("_in_old", F.lit(True)), ["run_id", "category_id"], "full")
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(~F.col("old_name").eqNullSafe(F.col("new_name")), F.lit("renamed"))
        .when(~F.col("old_path").eqNullSafe(F.col("new_path")), F.lit("moved"))
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "run_id", "category_id", "change", "old_name", "new_name", "old_path", "new_path")


def pending_categories(taxonomy: DataFrame, products: DataFrame) -> DataFrame:
    """Taxonomy rows whose category_id no loaded product carries."""
    loaded = products.select("category_id").where(F.col("category_id").isNotNull())
    return taxonomy.join(loaded, "category_id", "left_anti").select(*TAXONOMY_COLUMNS)


def subtree_item_counts(tree_replies: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct items listed directly under each node and under its whole subtree."""
    nodes = numbered_nodes(tree_replies).select("index", "category_id", "ord")
    listed = items.where(F.col("item_id").isNotNull()).select("category_id", "item_id").distinct()
    direct = nodes.join(listed, "category_id").groupBy("index").agg(F.count_distinct("item_id").alias("direct_items"))
    # each (category, item) pair contributes to every ancestor of every node carrying the category
    anc = category_ancestors(tree_replies).select("node_index", "ancestor_index")
    node_items = nodes.join(listed, "category_id").select(F.col("index").alias("node_index"), "item_id")
    subtree = node_items.join(anc, "node_index").select("ancestor_index", "item_id").distinct() \
        .groupBy("ancestor_index").agg(F.count(F.lit(1)).alias("subtree_items"))
    return (
        nodes.join(direct, "index", "left")
        .join(subtree.withColumnRenamed("ancestor_index", "index"), "index", "left")
        .select("index", "category_id",
                F.coalesce("direct_items", F.lit(0)).cast("bigint").alias("direct_items"),
                F.coalesce("subtree_items", F.lit(0)).cast("bigint").alias("subtree_items"))
    )


def outdated_category_paths(tree_replies: DataFrame, catalog: DataFrame, site: int = FEED_SITE) -> DataFrame:
    """Site rows whose category path the current tree doesn't have, and what became of the category.

    The path is looked up in the latest earlier tree that has it.  The current tree's node with the same id says where
    the category is now ('moved'); without one it was 'dropped'; a path that no tree ever had is 'unknown'.  Each
    distinct path is looked up once.  Returns id, status, category_id, old_path and current_path.
    """
    trees = valid_trees(tree_replies).select("run_id", "fetched_at", "categories")
    nodes = tree_nodes(trees).select("tree_run_id", "ord", F.try_variant_get("node", "$.id", "string").alias("category_id"),
                                     F.try_variant_get("node", "$.path", "string").alias("path")) \
        .join(F.broadcast(trees.select(F.col("run_id").alias("tree_run_id"), "fetched_at")), "tree_run_id").checkpoint(eager=True)
    newest = F.struct("fetched_at", "tree_run_id")
    current = nodes.agg(F.max(newest).alias("tree"))
    now = nodes.join(F.broadcast(current), newest == F.col("tree"), "left_semi")
    first = nodes.where(F.col("path").isNotNull()).groupBy("path", newest.alias("tree")).agg(F.min_by(F.struct("category_id"), "ord").alias("node"))
    known = first.groupBy("path").agg(F.max_by("node", "tree").alias("node")).select(F.col("path").alias("old_path"), F.lit(True).alias("known"), "node.category_id")
    places = now.where(F.col("category_id").isNotNull()).groupBy("category_id").agg(F.min_by(F.struct("path"), "ord").alias("place"))
    products = catalog.where((F.col("site_type_id") == site) & F.col("category_path").isNotNull()) \
        .select("id", strip_one_home_prefix("category_path").alias("old_path"))
    paths = products.select("old_path").distinct().join(now.select(F.col("path").alias("old_path")), "old_path", "left_anti") \
        .join(known, "old_path", "left").join(places, "category_id", "left")
    status = F.when(F.col("known").isNull(), "unknown").when(F.col("place").isNull(), "dropped").otherwise("moved")
    return products.join(paths.withColumn("status", status), "old_path") \
        .select("id", "status", "category_id", "old_path", F.col("place.path").alias("current_path"))
