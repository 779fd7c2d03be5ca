"""Prices over time: what successive merges did to the catalog, and how menus' prices develop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.scalars import FEED_SITE, top_menu
from shelfline.operators import merge
from shelfline.operators.sequence import consecutive_ids


def catalog_price_history(catalog: DataFrame, staged: DataFrame, site: int = FEED_SITE) -> DataFrame:
    """Every price change that merging one run after another makes to ``catalog``, without writing any version.

    A merge updates a row if the run's newest sighting of its item is newer than the row, which then takes its time.  So
    the runs that can update a row are those newer than all runs before them, and of these, those newer than the row
    as it first was; the price before is that of the previous such run.  An item without a row gets one in its
    first run, which is no change.  Returns id, change_no, sku, run_id, changed_at, old_price and new_price.
    """
    source = merge.merge_source(staged)
    sightings = source.groupBy("item_id", "run_id").agg(
        F.min("arrival").alias("arrival"), F.min_by(F.struct("stamp", "price"), merge._newest_key()).alias("newest"))
    runs = Window.partitionBy("item_id").orderBy("run_id")
    newer = sightings.select("item_id", "run_id", "arrival", "newest.stamp", "newest.price",
                             F.max("newest.stamp").over(runs.rowsBetween(Window.unboundedPreceding, -1)).alias("latest")) \
        .where(F.col("latest").isNull() | (F.col("stamp") > F.col("latest")))
    steps = newer.withColumns({"last_stamp": F.lag("stamp").over(runs), "last_price": F.lag("price").over(runs)}).checkpoint(eager=True)

    rows = merge.site_rows(catalog, site).select(F.col("sku_num").alias("item_id"), "id", "sku", F.col("updated_at").alias("since"), F.col("price").alias("first_price"))
    old = F.when(F.col("last_stamp") > F.col("since"), F.col("last_price")).otherwise(F.col("first_price"))
    known = steps.join(rows, "item_id").where(F.col("stamp") > F.col("since")).withColumn("old_price", old)

    fresh = steps.where(F.col("last_stamp").isNull()).join(rows.select("item_id"), "item_id", "left_anti").select("item_id", "arrival")
    numbered = consecutive_ids(fresh, ["arrival", "item_id"], merge.next_id(catalog)).select("item_id", "id", F.col("item_id").cast("string").alias("sku"))
    inserted = steps.where(F.col("last_stamp").isNotNull()).join(numbered, "item_id").withColumn("old_price", F.col("last_price"))

    columns = ["id", "sku", "run_id", F.col("stamp").alias("changed_at"), "old_price", F.col("price").alias("new_price")]
    changes = known.select(*columns).unionByName(inserted.select(*columns)).where(~F.col("old_price").eqNullSafe(F.col("new_price")))
    number = F.row_number().over(Window.partitionBy("id").orderBy("run_id"))
    return changes.select("id", number.alias("change_no"), "sku", "run_id", "changed_at", "old_price", "new_price")


def menu_price_index(items: DataFrame) -> DataFrame:
    """Chained price index of each top-level menu from run to run, 100 in its first.

    An item counts with its last price in a run and menu, compared with its own price in the nearest earlier run that
    has one there; the geometric mean of these ratios moves the index.  So items that appear or vanish don't move it.
    Windows run over one row per run, of an item in a menu and of a menu.
    """
    priced = items.where("item_id is not null and category_path is not null and sale_price > 0").withColumn("menu", top_menu("category_path"))
    last = priced.groupBy("menu", "item_id", "run_id").agg(
        F.max_by("sale_price", F.struct("fetched_at", "category_id", "page_no", "position")).cast("double").alias("price"))
    ratio = F.log(F.col("price") / F.lag("price").over(Window.partitionBy("menu", "item_id").orderBy("run_id")))
    per_run = last.withColumn("ratio", ratio).groupBy("menu", "run_id").agg(
        F.count("*").alias("items"), F.count("ratio").alias("matched"), F.coalesce(F.avg("ratio"), F.lit(0.0)).alias("change"))
    so_far = F.sum("change").over(Window.partitionBy("menu").orderBy("run_id"))
    return per_run.select("menu", "run_id", "items", "matched", F.exp("change").alias("change"), (100 * F.exp(so_far)).alias("price_index"))
