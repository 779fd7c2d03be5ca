"""Per-item histories over the listings: sightings, changes and versions.

Sightings are item rows with an item id, ordered per item by the page's
fetched_at, then arrival (run_id, category_id, page_no, position).  No
report gathers one item's sightings in one task: windows run over an item's
sightings of one hour, and carry the last state of earlier hours along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.scalars import in_stock_flag, trimmed
from shelfline.operators.ordered import with_previous

SIGHTING_ORDER = ["fetched_at", "run_id", "category_id", "page_no", "position"]


def sightings(items: DataFrame) -> DataFrame:
    return items.where(F.col("item_id").isNotNull())


def _followed(rows: DataFrame, value: str) -> DataFrame:
    """Sightings with their number and the ``previous`` value of their item."""
    return with_previous(rows, ["item_id"], SIGHTING_ORDER, value, F.date_trunc("hour", "fetched_at"))


def price_changes(items: DataFrame) -> DataFrame:
    priced = _followed(sightings(items).where(F.col("sale_price").isNotNull()), "sale_price").withColumn("old_price", F.col("previous.sale_price"))
    changed = priced.where(F.col("old_price") != F.col("sale_price"))
    pct = F.when(F.col("old_price") != 0,
                 (F.col("sale_price").cast("double") - F.col("old_price").cast("double"))
                 / F.col("old_price").cast("double") * 100)
    return changed.select("item_id", "fetched_at", "run_id", "category_id", "old_price",
                          F.col("sale_price").alias("new_price"), pct.alias("pct_change"))


def stock_transitions(items: DataFrame) -> DataFrame:
    flagged = _followed(sightings(items).withColumn("flag", in_stock_flag("stock")), "flag")
    return flagged.where(F.col("previous.flag") != F.col("flag")).select(
        "item_id", "fetched_at", "run_id", "category_id", F.col("previous.flag").alias("from_flag"), F.col("flag").alias("to_flag"))


def item_history(items: DataFrame) -> DataFrame:
    """One row per item and maximal stretch of sightings with equal (name, price, flag, upc).

    Only the first sighting of each stretch is followed further: a stretch ends where the next one starts.
    """
    states = sightings(items).withColumn("in_store", in_stock_flag("stock")).withColumn("state", F.struct("name", "sale_price", "in_store", "upc"))
    followed = _followed(states.select("item_id", *SIGHTING_ORDER, "state"), "state")
    starts = followed.where(F.col("previous").isNull() | ~F.col("previous.state").eqNullSafe(F.col("state"))) \
        .select("item_id", *SIGHTING_ORDER, "state", F.col("seq").alias("first_seq"))
    numbered = _followed(starts, "first_seq").select("item_id", "fetched_at", "state", "first_seq", "seq").checkpoint(eager=True)
    following = numbered.select("item_id", (F.col("seq") - 1).alias("seq"), F.col("fetched_at").alias("valid_to"), F.col("first_seq").alias("next_seq"))
    total = sightings(items).groupBy("item_id").agg((F.count(F.lit(1)) + 1).alias("end_seq"))
    return numbered.join(following, ["item_id", "seq"], "left").join(total, "item_id").select(
        "item_id", F.col("fetched_at").alias("valid_from"), "valid_to", "state.name", "state.sale_price", "state.in_store", "state.upc",
        (F.coalesce("next_seq", "end_seq") - F.col("first_seq")).alias("sightings"))


def first_seen_items(items: DataFrame) -> DataFrame:
    s = sightings(items)
    order = F.struct("run_id", "fetched_at", "category_id", "page_no", "position")
    return s.groupBy("item_id").agg(
        F.min_by(F.struct("run_id", "category_id", "fetched_at"), order).alias("f"),
        F.count_distinct("run_id").cast("int").alias("runs_seen"),
        F.count(F.lit(1)).alias("sightings"),
    ).select("item_id", F.col("f.run_id").alias("first_run_id"), F.col("f.category_id").alias("first_category_id"),
             F.col("f.fetched_at").alias("first_fetched_at"), "runs_seen", "sightings")


def run_diff(items: DataFrame, listings: DataFrame) -> DataFrame:
    """Each listing against the same category's previous intact listing.

    ``listings`` holds (run_id, category_id) of every intact listing, empty
    ones included, so an empty listing still counts as the previous one.
    """
    s = sightings(items).withColumn("flag", in_stock_flag("stock"))
    # one row per listing and item: its first page and position
    per = s.groupBy("run_id", "category_id", "item_id").agg(
        F.min_by(F.struct("name", "sale_price", "flag"), F.struct("page_no", "position")).alias("v"))
    listings = listings.select("run_id", "category_id").distinct()
    prev = listings.withColumn("prev_run_id", F.lag("run_id").over(
        Window.partitionBy("category_id").orderBy("run_id"))).where(F.col("prev_run_id").isNotNull())
    new = per.join(prev, ["run_id", "category_id"]).select(
        "run_id", "category_id", "prev_run_id", "item_id", F.col("v").alias("n"))
    old = per.join(prev.select(F.col("run_id").alias("cur_run"), "category_id", F.col("prev_run_id").alias("run_id")),
                   ["run_id", "category_id"]).select(
        F.col("cur_run").alias("run_id"), "category_id", F.col("run_id").alias("prev_run_id"), "item_id",
        F.col("v").alias("o"))
    both = new.join(old, ["run_id", "category_id", "prev_run_id", "item_id"], "full")
    changes = F.array_compact(F.array(
        F.when(F.col("o").isNull(), F.lit("added")),
        F.when(F.col("n").isNull(), F.lit("removed")),
        F.when(F.col("o").isNotNull() & F.col("n").isNotNull() & ~F.col("o.name").eqNullSafe(F.col("n.name")),
               F.lit("renamed")),
        F.when(F.col("o").isNotNull() & F.col("n").isNotNull() &
               ~F.col("o.sale_price").eqNullSafe(F.col("n.sale_price")), F.lit("price_changed")),
        F.when(F.col("o").isNotNull() & F.col("n").isNotNull() & ~F.col("o.flag").eqNullSafe(F.col("n.flag")),
               F.lit("stock_changed")),
    ))
    return both.select("run_id", "category_id", "item_id", F.explode(changes).alias("change"), "prev_run_id")


def multi_category_items(items: DataFrame) -> DataFrame:
    pairs = sightings(items).select("run_id", "item_id", "category_id").distinct()
    return pairs.groupBy("run_id", "item_id").agg(F.sort_array(F.collect_list("category_id")).alias("categories")) \
        .withColumn("n_categories", F.size("categories").cast("int")).where(F.col("n_categories") >= 2)


def upc_conflicts(items: DataFrame) -> DataFrame:
    pairs = sightings(items).select(trimmed("upc").alias("upc"), "item_id").where(F.length("upc") > 0).distinct()
    return pairs.groupBy("upc").agg(F.sort_array(F.collect_list("item_id")).alias("item_ids")) \
        .withColumn("n_items", F.size("item_ids").cast("int")).where(F.col("n_items") >= 2)
