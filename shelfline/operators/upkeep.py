"""Keeping the catalog in line with what the feed lists now, which merges alone don't do.

What an item's categories show is judged by each category's newest intact listing.  Replies
are parsed once, in the scan, into the item ids of each page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.scalars import FEED_SITE, in_stock_flag, minute_stamp, parse_minute, path_levels_blank, sku_number
from shelfline.operators import listings
from shelfline.operators.graph import connected_components
from shelfline.operators.stats import latest_sightings
from shelfline.operators.variant import field
from shelfline.sources.tables import CATALOG_COLUMNS


def listed_pages(pages: DataFrame) -> DataFrame:
    """Pages of intact listings with ``item_ids`` and ``newest``: whether no later intact listing of the category exists."""
    ids = F.transform(listings.item_objects(), lambda x: field(x, "itemId", "bigint"))
    counted = listings.counted_pages(listings.page_facts(pages, item_ids=ids))
    newest = counted.groupBy("category_id").agg(F.max("run_id").alias("last_run"))
    return counted.join(newest, "category_id").withColumn("newest", F.col("run_id") == F.col("last_run")).drop("last_run").checkpoint(eager=True)


def _item_number(site: int):
    """The item a row stands for; NULL for rows of other sites and without a numeric SKU."""
    return F.when(F.col("site_type_id") == site, sku_number("sku"))


def _with_items(catalog: DataFrame, facts: DataFrame, site: int) -> DataFrame:
    """``catalog`` with the columns of ``facts`` (one row per item_id); rows that stand for no item bypass the join."""
    rows = catalog.withColumn("item_id", _item_number(site))
    return rows.where("item_id is not null").join(facts, "item_id", "left").unionByName(rows.where("item_id is null"), allowMissingColumns=True)


def retire_delisted(catalog: DataFrame, pages: DataFrame, site: int = FEED_SITE) -> DataFrame:
    """The next catalog, with items out of stock that the newest listings don't show any more.

    The change is stamped with the start of the newest listing of any category that ever showed the item; rows updated
    since then stay as they are.
    """
    listed = listed_pages(pages)
    pulled = listed.where("newest and page_no = 1").groupBy("category_id").agg(F.max("fetched_at").alias("pulled_at"))
    shown = listed.select("category_id", "newest", F.explode("item_ids").alias("item_id")).where("item_id is not null") \
        .groupBy("item_id", "category_id").agg(F.max("newest").alias("newest"))
    gone = shown.join(pulled, "category_id").groupBy("item_id").agg(F.max("newest").alias("listed"), F.max("pulled_at").alias("pulled_at")) \
        .where("not listed").select("item_id", parse_minute(minute_stamp("pulled_at")).alias("gone_at"))
    out = F.coalesce((F.col("updated_at") < F.col("gone_at")) & (F.col("in_store") != 0), F.lit(False))
    return _with_items(catalog, gone, site).withColumn("out", out).withColumns({
        "in_store": F.when(F.col("out"), 0).otherwise(F.col("in_store")),
        "updated_at": F.when(F.col("out"), F.col("gone_at")).otherwise(F.col("updated_at"))}).select(*CATALOG_COLUMNS)


def repair_category_paths(catalog: DataFrame, taxonomy: DataFrame, pages: DataFrame, site: int = FEED_SITE) -> DataFrame:
    """The next catalog, with each listed product under the path of a category that lists it now.

    A path that one of the item's categories has stays; any other becomes that of its first category in the tree.
    """
    places = taxonomy.where("category_id is not null").groupBy("category_id").agg(F.min_by(F.struct("index", "path"), "index").alias("place")) \
        .where("place.path is not null")
    shown = listed_pages(pages).where("newest").select("category_id", F.explode("item_ids").alias("item_id")).where("item_id is not null").distinct()
    paths = shown.join(places, "category_id").groupBy("item_id").agg(F.array_sort(F.collect_list("place")).alias("places"))
    path = F.when(F.array_contains("places.path", F.col("category_path")), F.col("category_path")).otherwise(F.col("places")[0]["path"])
    rows = _with_items(catalog, paths, site).withColumn("now", path)
    levels = path_levels_blank("now")
    keep = lambda name, value: F.when(F.col("places").isNotNull(), value).otherwise(F.col(name))
    return rows.withColumns({"menu_name": keep("menu_name", levels[0]), "category_name": keep("category_name", levels[1]),
                             "subcategory_name": keep("subcategory_name", levels[2]), "category_path": keep("category_path", F.col("now"))}).select(*CATALOG_COLUMNS)


def catalog_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows of ``new`` that ``old`` lacks ('insert') or has otherwise ('update'), with the names of the columns that differ.

    Putting these rows into ``old`` by id gives ``new``; merges delete nothing, so no other change exists.
    """
    was = old.select(F.struct(*CATALOG_COLUMNS).alias("was"), F.col("id"))
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("was")[c]), F.lit(c)) for c in CATALOG_COLUMNS]))
    return new.join(was, "id", "left").withColumn("changed_columns", changed).where(F.size("changed_columns") > 0) \
        .select("id", F.when(F.col("was").isNull(), "insert").otherwise("update").alias("op"), "changed_columns", *CATALOG_COLUMNS[1:])


def variant_families(items: DataFrame) -> DataFrame:
    """Families of items linked by their parent ids, with their stock and price range at each item's latest sighting.

    ``family_id`` is the smallest id in the family, parents that are never listed included.
    """
    latest = latest_sightings(items, ["parent_item_id", "sale_price", "stock"]).checkpoint(eager=True)
    linked = connected_components(latest.where("parent_item_id is not null").select(F.col("item_id").alias("a"), F.col("parent_item_id").alias("b"))).checkpoint(eager=True)
    names = linked.groupBy("component").agg(F.min("node").alias("family_id"))
    families = linked.join(names, "component").select(F.col("node").alias("item_id"), "family_id")
    return latest.join(families, "item_id", "left").groupBy(F.coalesce("family_id", "item_id").alias("family_id")).agg(
        F.count("*").alias("items"), F.sum(in_stock_flag("stock")).cast("bigint").alias("in_stock"),
        F.min("sale_price").alias("min_price"), F.max("sale_price").alias("max_price"))


def pull_schedule(taxonomy: DataFrame, start: int, pages: DataFrame, calls_per_day: int = 10) -> DataFrame:
    """Which categories each coming day fetches, once around the tree from index ``start``, within the daily call limit.

    A category takes as many calls as its newest intact listing has pages.  None is split: one that doesn't fit opens the
    next day, and one above the limit has a day to itself.  The plan has at most one tree's categories; how the days
    fill up depends on all before, so it is worked out in one pass over them.
    """
    sizes = listed_pages(pages).where("newest").groupBy("category_id").agg(F.count("*").cast("int").alias("calls"))
    turn = F.struct((F.col("index") < start).alias("later"), "index")
    cycle = taxonomy.where("category_id is not null").groupBy("category_id").agg(F.min(turn).alias("turn")).join(sizes, "category_id", "left")
    plan, day, left = [], 0, 0
    for position, row in enumerate(cycle.orderBy("turn").collect(), 1):
        calls = row.calls or 1
        if not plan or calls > left:
            day, left = day + 1, calls_per_day
        left -= calls
        plan.append((position, day, row.turn["index"], row.category_id, calls))
    return taxonomy.sparkSession.createDataFrame(plan, "position int, day int, index bigint, category_id string, calls int")
