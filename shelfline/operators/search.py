"""UPC search replies: category lookup, search quality and the resume point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.scalars import FEED_SITE, trimmed
from shelfline.operators.variant import json_value


def parsed_searches(replies: DataFrame) -> DataFrame:
    doc = json_value("body")
    items = F.try_variant_get(doc, "$.items", "array<variant>")
    return replies.select(
        "run_id", "fetched_at", trimmed("upc").alias("upc"), doc.isNotNull().alias("is_json"),
        F.coalesce(F.size(items), F.lit(0)).cast("int").alias("hits"),
        F.try_variant_get(F.get(items, 0), "$.categoryNode", "string").alias("category_id"),
        F.try_variant_get(F.get(items, 0), "$.itemId", "bigint").alias("item_id"),
    )


def _chosen_replies(replies: DataFrame) -> DataFrame:
    """Per trimmed UPC its latest readable reply ``c``; NULL where none is readable."""
    s = parsed_searches(replies).where(F.length("upc") > 0)
    upcs = s.select("upc").distinct()
    chosen = s.where("is_json").groupBy("upc").agg(
        F.max_by(F.struct("category_id", "item_id", "hits", "fetched_at"), F.struct("fetched_at", "run_id")).alias("c"))
    return upcs.join(chosen, "upc", "left")


def upc_categories(replies: DataFrame) -> DataFrame:
    """Per trimmed UPC: category of the best hit in the latest readable reply."""
    return _chosen_replies(replies).select("upc", "c.category_id", "c.hits", "c.fetched_at")


def search_hit_agreement(replies: DataFrame, items: DataFrame) -> DataFrame:
    """Per trimmed UPC whether the best hit's category is one that lists the hit item.

    Returns upc, hit_item_id, hit_category_id, listed_category_ids (sorted, over all runs) and agrees, which is NULL where
    the hit names no category or no listing shows the item.
    """
    hits = _chosen_replies(replies).select("upc", F.col("c.item_id").alias("hit_item_id"), F.col("c.category_id").alias("hit_category_id"))
    listed = items.select(F.col("item_id").alias("hit_item_id"), "category_id").join(hits.select("hit_item_id").distinct(), "hit_item_id", "left_semi") \
        .groupBy("hit_item_id").agg(F.array_sort(F.collect_set("category_id")).alias("listed"))
    found = F.coalesce("listed", F.array().cast("array<string>"))
    agrees = F.when(F.size(found) > 0, F.array_contains(found, F.col("hit_category_id")))
    return hits.join(listed, "hit_item_id", "left").select("upc", "hit_item_id", "hit_category_id", found.alias("listed_category_ids"),
                                                          F.when(F.col("hit_category_id").isNotNull(), agrees).alias("agrees"))


def search_quality(replies: DataFrame, taxonomy: DataFrame) -> DataFrame:
    s = parsed_searches(replies)
    known = taxonomy.select("category_id").where(F.col("category_id").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    j = s.join(known, "category_id", "left")
    return j.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("searches"),
        F.sum((~F.col("is_json")).cast("bigint")).alias("not_json"),
        F.sum((F.col("is_json") & (F.col("hits") == 0)).cast("bigint")).alias("no_hit"),
        F.sum((F.col("is_json") & (F.col("hits") >= 2)).cast("bigint")).alias("multi_hit"),
        F.sum((F.col("is_json") & F.col("category_id").isNotNull() & F.col("_known").isNull()).cast("bigint"))
        .alias("unknown_category"),
    )


def anchor_upc(catalog: DataFrame, site: int = FEED_SITE) -> DataFrame:
    """UPC of the newest in-stock site row with a UPC (at most one row)."""
    rows = catalog.where((F.col("site_type_id") == site) & (F.col("in_store") == 1) & F.col("upc").isNotNull())
    return rows.agg(F.max_by("upc", F.struct("created_at", "id")).alias("upc")).where(F.col("upc").isNotNull())


def resume_start(taxonomy: DataFrame, catalog: DataFrame, searches: DataFrame, site: int = FEED_SITE) -> int:
    """Taxonomy index the next refresh starts at (0 when any lookup finds nothing
    or the anchor is the last category).  A single scalar."""
    anchor = anchor_upc(catalog, site).select(trimmed("upc").alias("upc"))
    s = parsed_searches(searches).where("is_json").join(anchor, "upc", "left_semi")
    hit = s.agg(F.max_by("category_id", F.struct("fetched_at", "run_id")).alias("category_id"))
    idx = taxonomy.join(hit, "category_id").agg(F.min("index").alias("i"))
    last = taxonomy.agg(F.max("index").alias("last"))
    i = idx.first()["i"]
    last_index = last.first()["last"]
    if i is None or i == last_index:
        return 0
    return int(i)


def resume_categories(taxonomy: DataFrame, catalog: DataFrame, searches: DataFrame,
                      site: int = FEED_SITE, inclusive: bool = True) -> DataFrame:
    start = resume_start(taxonomy, catalog, searches, site)
    if not inclusive and start > 0:
        start += 1
    return taxonomy.where(F.col("index") >= start)
