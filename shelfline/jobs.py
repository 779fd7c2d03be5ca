"""Named jobs over a data folder holding the feed's raw tables.

Each function takes a session and the folder that holds
``tree_replies``, ``item_pages``, ``search_replies``, ``trend_replies``,
``product_catalog`` and ``loaded_products`` (``<name>.parquet``) and
returns the job's result as a DataFrame.  Jobs that write tables write
them under a fresh folder inside the session's shared checkpoint folder
and return what they wrote, read back from storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import catalog as cat_ops
from shelfline.operators import (attr_bags, history, listings, merge, price_history, search, similar_names, staging,
                                 stats, taxonomy, trending, upkeep)
from shelfline.operators.variant import field
from shelfline.plans import initial_load as initial_plan
from shelfline.plans import refresh as refresh_plan
from shelfline.plans import trending as trending_plan
from shelfline.session import scratch_location
from shelfline.sources import sinks, tables


# --- listings -----------------------------------------------------------------

def item_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return listings.item_rows(tables.item_pages(spark, base_dir))


def corrupt_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return listings.corrupt_categories(tables.item_pages(spark, base_dir))


def missing_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return listings.missing_pages(tables.item_pages(spark, base_dir))


def next_page_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return listings.next_page_requests(tables.item_pages(spark, base_dir))


def late_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return listings.late_replies(tables.item_pages(spark, base_dir))


def dedup_replays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the de-duplicated replies (body included) and reports copies per reply."""
    out = sinks.replace_table(listings.replay_counts(tables.item_pages(spark, base_dir)),
                              scratch_location(spark, "clean_replies"))
    return spark.read.parquet(out).drop("body")


def pull_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return listings.pull_counts(tables.item_pages(spark, base_dir))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    from shelfline.operators.quality import quality_report as report

    return report(tables.item_pages(spark, base_dir))


# --- staging and merge --------------------------------------------------------

def stage_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.stage_items(tables.item_pages(spark, base_dir))


def reject_items(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = tables.item_pages(spark, base_dir)
    intact = listings.intact_pages(pages)
    return staging.initial_rejects(pages, intact).unionByName(staging.refresh_rejects(pages, intact)).unionByName(
        trending.trending_rejects(tables.trend_replies(spark, base_dir)))


def _merge_inputs(spark: SparkSession, base_dir: str):
    return tables.product_catalog(spark, base_dir), staging.staged_rows(tables.item_pages(spark, base_dir))


def _versioned(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = sinks.write_version(df, scratch_location(spark, name))
    return spark.read.schema(tables.CATALOG).parquet(path)


def upsert_by_sku(spark: SparkSession, base_dir: str) -> DataFrame:
    catalog, staged = _merge_inputs(spark, base_dir)
    return _versioned(spark, merge.upsert_by_sku(catalog, staged), "catalog")


def upsert_by_name_upc(spark: SparkSession, base_dir: str) -> DataFrame:
    catalog, staged = _merge_inputs(spark, base_dir)
    return _versioned(spark, merge.upsert_by_name_upc(catalog, staged), "catalog")


def insert_new_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge.insert_new_items(*_merge_inputs(spark, base_dir))


def insert_new_bulk(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge.insert_new_bulk(*_merge_inputs(spark, base_dir))


def update_by_sku(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge.update_by_sku(*_merge_inputs(spark, base_dir))


def update_by_name_upc(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge.update_by_name_upc(*_merge_inputs(spark, base_dir))


def count_new_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge.count_new_rows(*_merge_inputs(spark, base_dir))


def backfill_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return _versioned(spark, merge.backfill_levels(tables.product_catalog(spark, base_dir)), "catalog")


def refresh_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh_plan.run(spark, base_dir, tables.table_path(base_dir, "product_catalog"),
                            scratch_location(spark, "refresh"))


def initial_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return initial_plan.run(spark, tables.table_path(base_dir, "tree_replies"),
                            tables.table_path(base_dir, "item_pages"), scratch_location(spark, "initial_load"))


# --- taxonomy -----------------------------------------------------------------

def load_taxonomy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replaces the taxonomy table and exports it as CSV; returns the table."""
    out = scratch_location(spark, "taxonomy")
    path = sinks.replace_table(taxonomy.load_taxonomy(tables.tree_replies(spark, base_dir)), os.path.join(out, "taxonomy"))
    written = spark.read.parquet(path)
    sinks.export_csv(written, os.path.join(out, "taxonomy_csv"))
    return written


def leaf_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return taxonomy.leaf_categories(tables.tree_replies(spark, base_dir))


def order_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return taxonomy.order_categories(taxonomy.load_taxonomy(tables.tree_replies(spark, base_dir)))


def category_ancestors(spark: SparkSession, base_dir: str) -> DataFrame:
    return taxonomy.category_ancestors(tables.tree_replies(spark, base_dir))


def taxonomy_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return taxonomy.taxonomy_diff(tables.tree_replies(spark, base_dir))


def taxonomy_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return taxonomy.taxonomy_violations(tables.tree_replies(spark, base_dir))


def subtree_item_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return taxonomy.subtree_item_counts(tables.tree_replies(spark, base_dir), _items(spark, base_dir))


def pending_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return taxonomy.pending_categories(taxonomy.load_taxonomy(tables.tree_replies(spark, base_dir)),
                                       tables.loaded_products(spark, base_dir))


def resume_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.resume_categories(taxonomy.load_taxonomy(tables.tree_replies(spark, base_dir)),
                                    tables.product_catalog(spark, base_dir), tables.search_replies(spark, base_dir))


# --- searches -----------------------------------------------------------------

def upc_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.upc_categories(tables.search_replies(spark, base_dir))


def search_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.search_quality(tables.search_replies(spark, base_dir),
                                 taxonomy.load_taxonomy(tables.tree_replies(spark, base_dir)))


def search_hit_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.search_hit_agreement(tables.search_replies(spark, base_dir), listings.item_rows(tables.item_pages(spark, base_dir)))


# --- item histories -----------------------------------------------------------

def _items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed item rows, written once to the shared checkpoint folder.

    Reports read them in several branches (latest prices, medians,
    sequences); reading narrow stored rows keeps each branch's plan small
    and avoids re-deriving items from the replies per branch.
    """
    return listings.item_rows(tables.item_pages(spark, base_dir)).checkpoint(eager=True)


def item_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.item_history(_items(spark, base_dir))


def price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.price_changes(_items(spark, base_dir))


def stock_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.stock_transitions(_items(spark, base_dir))


def first_seen_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.first_seen_items(_items(spark, base_dir))


def run_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = tables.item_pages(spark, base_dir)
    intact = listings.listing_status(listings.page_facts(pages)).where("intact")
    return history.run_diff(_items(spark, base_dir), intact)


def multi_category_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.multi_category_items(_items(spark, base_dir))


def upc_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.upc_conflicts(_items(spark, base_dir))


def catalog_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_history.catalog_price_history(*_merge_inputs(spark, base_dir))


def menu_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_history.menu_price_index(listings.item_rows(tables.item_pages(spark, base_dir)))


# --- statistics ---------------------------------------------------------------

def _items_with_brand(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = listings.item_rows(tables.item_pages(spark, base_dir), keep_item=True)
    return rows.withColumn("brand_name", field(F.col("item"), "brandName", "string")).drop("item", "landed_at") \
        .checkpoint(eager=True)


def price_stats_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.price_stats_by_category(_items(spark, base_dir))


def price_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.price_outliers(_items(spark, base_dir))


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.approx_price_quantiles(_items(spark, base_dir))


def approx_distinct_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.approx_distinct_items(_items(spark, base_dir))


def approx_top_brands(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.approx_top_brands(_items_with_brand(spark, base_dir))


def menu_stock_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.menu_stock_rate(_items(spark, base_dir))


def top_brands_per_menu(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.top_brands_per_menu(_items_with_brand(spark, base_dir))


# --- catalog ------------------------------------------------------------------

def catalog_attrs(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat_ops.catalog_attrs(tables.product_catalog(spark, base_dir))


def catalog_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat_ops.catalog_violations(tables.product_catalog(spark, base_dir))


def product_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat_ops.product_clusters(tables.product_catalog(spark, base_dir))


def cross_site_price_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    catalog = tables.product_catalog(spark, base_dir)
    return cat_ops.cross_site_price_spread(catalog, cat_ops.product_clusters(catalog))


def site_upc_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat_ops.site_upc_overlap(tables.product_catalog(spark, base_dir))


def brand_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat_ops.brand_variants(tables.product_catalog(spark, base_dir), tables.loaded_products(spark, base_dir))


def unseen_catalog_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat_ops.unseen_catalog_items(tables.product_catalog(spark, base_dir), _items(spark, base_dir))


def dedup_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat_ops.dedup_products(tables.loaded_products(spark, base_dir))


def pulled_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat_ops.pulled_categories(tables.loaded_products(spark, base_dir))


def latest_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat_ops.latest_category(tables.loaded_products(spark, base_dir))


def append_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat_ops.append_history(tables.loaded_products(spark, base_dir),
                                  staging.stage_items(tables.item_pages(spark, base_dir)))


def products_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    from shelfline.operators.csv_export import roundtrip

    return roundtrip(tables.loaded_products(spark, base_dir).drop("index"), scratch_location(spark, "products_csv"))


def load_into_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    merged = cat_ops.load_into_catalog(tables.loaded_products(spark, base_dir), tables.product_catalog(spark, base_dir))
    return _versioned(spark, merged, "catalog")


def similar_name_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return similar_names.similar_name_matches(tables.product_catalog(spark, base_dir))


def outdated_category_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    return taxonomy.outdated_category_paths(tables.tree_replies(spark, base_dir), tables.product_catalog(spark, base_dir))


def retire_delisted(spark: SparkSession, base_dir: str) -> DataFrame:
    return _versioned(spark, upkeep.retire_delisted(tables.product_catalog(spark, base_dir), tables.item_pages(spark, base_dir)), "catalog")


def repair_category_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    taxonomy_rows = taxonomy.load_taxonomy(tables.tree_replies(spark, base_dir))
    repaired = upkeep.repair_category_paths(tables.product_catalog(spark, base_dir), taxonomy_rows, tables.item_pages(spark, base_dir))
    return _versioned(spark, repaired, "catalog")


def restore_attr_bags(spark: SparkSession, base_dir: str) -> DataFrame:
    return _versioned(spark, attr_bags.restore_attr_bags(tables.product_catalog(spark, base_dir)), "catalog")


def catalog_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the first refresh changed, written as a table of its own."""
    changes = upkeep.catalog_changes(tables.product_catalog(spark, base_dir), refresh_catalog(spark, base_dir))
    return spark.read.parquet(sinks.replace_table(changes, scratch_location(spark, "catalog_changes")))


def variant_families(spark: SparkSession, base_dir: str) -> DataFrame:
    return upkeep.variant_families(listings.item_rows(tables.item_pages(spark, base_dir)))


def pull_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    taxonomy_rows = taxonomy.load_taxonomy(tables.tree_replies(spark, base_dir))
    start = search.resume_start(taxonomy_rows, tables.product_catalog(spark, base_dir), tables.search_replies(spark, base_dir))
    return upkeep.pull_schedule(taxonomy_rows, start, tables.item_pages(spark, base_dir))


# --- trending -----------------------------------------------------------------

def trending_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return trending_plan.run(spark, tables.table_path(base_dir, "trend_replies"),
                             scratch_location(spark, "trending"))


def trending_rank_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return trending.trending_rank_changes(tables.trend_replies(spark, base_dir))


def trending_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return trending.trending_streaks(tables.trend_replies(spark, base_dir))


def trending_brand_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return trending.trending_brand_share(tables.trend_replies(spark, base_dir))


def trending_catalog_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return trending.trending_catalog_gaps(tables.trend_replies(spark, base_dir), tables.product_catalog(spark, base_dir))


def trending_price_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return trending.trending_price_gap(tables.trend_replies(spark, base_dir), tables.product_catalog(spark, base_dir))


# --- menu classifier -----------------------------------------------------------

def category_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    from shelfline.operators.classifier import category_classifier as classify

    return classify(_items(spark, base_dir), taxonomy.load_taxonomy(tables.tree_replies(spark, base_dir)))


def listing_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    from shelfline.operators.coverage import listing_coverage as coverage

    return coverage(tables.tree_replies(spark, base_dir), tables.item_pages(spark, base_dir))
