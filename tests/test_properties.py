"""Properties of the merge and of the plans over the small data set."""

import os

from pyspark.sql import functions as F

from shelfline import jobs
from shelfline.operators import listings, staging
from shelfline.sources import tables


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    pages = tables.item_pages(spark, folder)
    a = sorted(map(tuple, listings.item_rows(pages).collect()))
    b = sorted(map(tuple, listings.item_rows(pages.repartition(7)).collect()))
    assert a == b


def test_csv_roundtrip_loses_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_dir, "sf0.001")
    src = tables.loaded_products(spark, folder).drop("index")
    back = jobs.products_csv_roundtrip(spark, folder)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, src.collect()), key=str)


def test_initial_load_index_matches_a_listing_window(spark, data_dir):
    from pyspark.sql import Window

    folder = os.path.join(data_dir, "sf0.01")
    rows = staging.initial_products(tables.item_pages(spark, folder))
    brute = listings.listing_items(tables.item_pages(spark, folder))
    brute = staging.with_missing(brute, staging.INITIAL_REQUIRED).where(F.size("missing_keys") == 0)
    brute = brute.withColumn("index", F.row_number().over(
        Window.partitionBy("run_id", "category_id").orderBy("page_no", "position")) - 1)
    got = sorted((r["run_id"], r["category_id"], r["index"], r["external_product_id"]) for r in rows.collect())
    brute = brute.withColumn("external_product_id", F.try_variant_get("item", "$.itemId", "bigint"))
    want = sorted((r["run_id"], r["category_id"], r["index"], r["external_product_id"]) for r in brute.collect())
    assert got == want
