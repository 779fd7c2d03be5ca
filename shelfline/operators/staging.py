"""Flat product rows built from listed items, and the items a job rejects.

Two row shapes exist.  The refresh job stages 16 columns plus a 0/1 stock
flag; the initial load writes 19 columns including three category-path
levels.  Each job reads some item keys unconditionally; an item lacking
one of them is quarantined with the names of the missing keys instead of
stopping the run (a JSON null counts as present).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.scalars import FEED_SITE, in_stock_flag, minute_stamp, path_levels_null
from shelfline.operators.listings import LISTING_KEY, intact_pages, listing_items
from shelfline.operators.ordered import sum_before
from shelfline.operators.variant import field, json_bag, missing_keys

# pages per block when summing a listing's page counts
PAGE_BLOCK = 1024

# Keys each job reads unconditionally from an item.
REFRESH_REQUIRED = ["stock", "name"]
INITIAL_REQUIRED = ["stock", "name", "parentItemId", "productTrackingUrl", "rhid", "bundle",
                    "clearance", "freeShippingOver35Dollars"]
TRENDING_REQUIRED = ["itemId", "parentItemId", "name", "categoryPath"]

# Keys packed into the attribute bag, in bag order.
REFRESH_BAG_KEYS = ["stock", "parentItemId", "productTrackingUrl", "clearance",
                    "freeShippingOver35Dollars", "rhid", "attributes", "shortDescription",
                    "longDescription", "preOrder", "addToCartUrl", "affiliateAddToCartUrl"]
INITIAL_BAG_KEYS = ["parentItemId", "productTrackingUrl", "rhid", "bundle", "clearance", "stock",
                    "freeShippingOver35Dollars", "attributes", "shortDescription", "longDescription",
                    "preOrder", "addToCartUrl", "affiliateAddToCartUrl"]

STAGE_COLUMNS = ["run_id", "page_no", "position", "in_store", "name", "category_id", "category_path",
                 "url", "site_type_id", "created_at", "updated_at", "upc", "unique_attrs",
                 "orig_thumbnail_url", "orig_image_misc_url", "brand", "external_product_id", "price",
                 "gender", "in_store_boolean"]

PRODUCT_COLUMNS = ["index", "in_store", "name", "category_id", "category_path", "menu_name",
                   "category_name", "subcategory_name", "url", "site_type_id", "created_at",
                   "updated_at", "upc", "unique_attrs", "orig_thumbnail_url", "orig_image_misc_url",
                   "brand", "external_product_id", "price", "gender"]


def _common_columns(item, fetched_at):
    stamp = minute_stamp(fetched_at)
    return {
        "in_store": field(item, "stock", "string"),
        "name": field(item, "name", "string"),
        "category_path": field(item, "categoryPath", "string"),
        "url": field(item, "productUrl", "string"),
        "site_type_id": F.lit(FEED_SITE).cast("int"),
        "created_at": stamp,
        "updated_at": stamp,
        "upc": field(item, "upc", "string"),
        "orig_thumbnail_url": field(item, "thumbnailImage", "string"),
        "orig_image_misc_url": field(item, "largeImage", "string"),
        "brand": field(item, "brandName", "string"),
        "external_product_id": field(item, "itemId", "bigint"),
        "price": field(item, "salePrice", "decimal(12,2)"),
        "gender": field(item, "gender", "string"),
    }


def with_missing(items: DataFrame, required: list[str]) -> DataFrame:
    """Adds ``missing_keys`` (sorted names of absent required keys)."""
    return items.withColumn("missing_keys", missing_keys(F.col("item"), required))


def staged_rows(pages: DataFrame, runs: list[int] | None = None, intact: DataFrame | None = None) -> DataFrame:
    """Staging rows of intact listings, with the page's fetched_at and landed_at kept
    for ordering (arrival order: run_id, fetched_at, category_id, page_no, position)."""
    items = listing_items(_only_runs(pages, runs), intact)
    kept = with_missing(items, REFRESH_REQUIRED).where(F.size("missing_keys") == 0)
    item = F.col("item")
    cols = _common_columns(item, F.col("fetched_at"))
    return kept.select(
        "run_id", "page_no", "position",
        cols["in_store"].alias("in_store"), cols["name"].alias("name"), "category_id",
        *[cols[c].alias(c) for c in ["category_path", "url", "site_type_id", "created_at", "updated_at", "upc"]],
        json_bag(item, REFRESH_BAG_KEYS).alias("unique_attrs"),
        *[cols[c].alias(c) for c in ["orig_thumbnail_url", "orig_image_misc_url", "brand",
                                     "external_product_id", "price", "gender"]],
        in_stock_flag(cols["in_store"]).alias("in_store_boolean"),
        "fetched_at", "landed_at",
    )


def stage_items(pages: DataFrame, runs: list[int] | None = None) -> DataFrame:
    """Refresh staging rows (rejected items excluded)."""
    return staged_rows(pages, runs).select(*STAGE_COLUMNS)


def _only_runs(pages: DataFrame, runs: list[int] | None) -> DataFrame:
    return pages if runs is None else pages.where(F.col("run_id").isin(list(runs)))


def listing_rejects(pages: DataFrame, profile: str, required: list[str],
                    intact: DataFrame | None = None) -> DataFrame:
    """Items of intact listings lacking a required key, with the missing key names."""
    items = with_missing(listing_items(pages, intact), required)
    return items.where(F.size("missing_keys") > 0).select(
        F.lit(profile).alias("profile"), "run_id", "category_id", "page_no",
        F.lit(None).cast("bigint").alias("snapshot_id"), "position",
        field(F.col("item"), "itemId", "bigint").alias("item_id"), "missing_keys")


def initial_products(pages: DataFrame, intact: DataFrame | None = None) -> DataFrame:
    """Flat product rows of the initial load, one per kept item of an intact listing.

    ``index`` is the 0-based rank of kept rows within the listing by page
    and array position.  It is computed without a listing-wide window: the
    kept items of a page are filtered inside the page's array (so their
    rank within the page needs no shuffle), and only the narrow per-page
    counts are summed per listing to give each page its offset.
    """
    pages_ok = intact if intact is not None else intact_pages(pages)
    kept_expr = "filter(items, x -> " + " AND ".join(
        f"variant_get(x, '$.{k}', 'variant') IS NOT NULL" for k in INITIAL_REQUIRED) + ")"
    with_kept = pages_ok.select("run_id", "category_id", "page_no", "fetched_at",
                                F.expr(kept_expr).alias("kept"))
    offsets = sum_before(
        with_kept.select(*LISTING_KEY, "page_no", F.size("kept").alias("n_kept")),
        LISTING_KEY, ["page_no"], "n_kept", "offset", F.floor(F.col("page_no") / PAGE_BLOCK),
    ).select(*LISTING_KEY, "page_no", "offset")
    exploded = with_kept.select("run_id", "category_id", "page_no", "fetched_at",
                                F.posexplode("kept").alias("rank_in_page", "item"))
    rows = exploded.join(offsets, [*LISTING_KEY, "page_no"])
    item = F.col("item")
    cols = _common_columns(item, F.col("fetched_at"))
    levels = path_levels_null(cols["category_path"])
    return rows.select(
        "run_id",
        (F.col("offset") + F.col("rank_in_page")).cast("bigint").alias("index"),
        cols["in_store"].alias("in_store"), cols["name"].alias("name"), "category_id",
        cols["category_path"].alias("category_path"),
        levels[0].alias("menu_name"), levels[1].alias("category_name"), levels[2].alias("subcategory_name"),
        *[cols[c].alias(c) for c in ["url", "site_type_id", "created_at", "updated_at", "upc"]],
        json_bag(item, INITIAL_BAG_KEYS).alias("unique_attrs"),
        *[cols[c].alias(c) for c in ["orig_thumbnail_url", "orig_image_misc_url", "brand",
                                     "external_product_id", "price", "gender"]],
    )


def initial_rejects(pages: DataFrame, intact: DataFrame | None = None) -> DataFrame:
    return listing_rejects(pages, "initial", INITIAL_REQUIRED, intact)


def refresh_rejects(pages: DataFrame, intact: DataFrame | None = None) -> DataFrame:
    return listing_rejects(pages, "refresh", REFRESH_REQUIRED, intact)
