"""Explicit schemas and readers for the feed's tables.

Every table is read with a declared schema, so a changed file never
silently changes a column type, and Parquet scans prune to the columns a
plan uses.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

TREE_REPLIES = "run_id bigint, fetched_at timestamp_ntz, body string"
ITEM_PAGES = (
    "run_id bigint, category_id string, page_no int, fetched_at timestamp_ntz, "
    "landed_at timestamp_ntz, body string"
)
SEARCH_REPLIES = "run_id bigint, upc string, fetched_at timestamp_ntz, body string"
TREND_REPLIES = "snapshot_id bigint, fetched_at timestamp_ntz, body string"
CATALOG = (
    "id bigint, in_store int, name string, category_path string, sku string, url string, "
    "site_type_id int, created_at timestamp_ntz, updated_at timestamp_ntz, upc string, "
    "unique_attrs string, inventory_last_seen_at timestamp_ntz, orig_thumbnail_url string, "
    "orig_image_misc_url string, brand string, external_product_id bigint, price decimal(12,2), "
    "gender string, menu_name string, category_name string, subcategory_name string"
)
LOADED_PRODUCTS = (
    "index bigint, in_store string, name string, category_id string, category_path string, "
    "menu_name string, category_name string, subcategory_name string, url string, "
    "site_type_id int, created_at string, updated_at string, upc string, unique_attrs string, "
    "orig_thumbnail_url string, orig_image_misc_url string, brand string, "
    "external_product_id bigint, price decimal(12,2), gender string"
)

SCHEMAS = {
    "tree_replies": TREE_REPLIES,
    "item_pages": ITEM_PAGES,
    "search_replies": SEARCH_REPLIES,
    "trend_replies": TREND_REPLIES,
    "product_catalog": CATALOG,
    "loaded_products": LOADED_PRODUCTS,
}



def column_names(ddl: str) -> list[str]:
    """Column names of a DDL schema string (commas inside type parentheses ignored)."""
    return [part.strip().split(" ")[0] for part in re.split(r",(?![^()]*\))", ddl)]


CATALOG_COLUMNS = column_names(CATALOG)
LOADED_COLUMNS = column_names(LOADED_PRODUCTS)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (``<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one of the feed's tables from ``path`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def tree_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, table_path(base_dir, "tree_replies"), "tree_replies")


def item_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, table_path(base_dir, "item_pages"), "item_pages")


def search_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, table_path(base_dir, "search_replies"), "search_replies")


def trend_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, table_path(base_dir, "trend_replies"), "trend_replies")


def product_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, table_path(base_dir, "product_catalog"), "product_catalog")


def loaded_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, table_path(base_dir, "loaded_products"), "loaded_products")
