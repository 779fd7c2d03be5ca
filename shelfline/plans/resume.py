"""The daily pull: continue where the last refresh stopped.

The newest in-stock product of the catalog shows how far the last run came; its UPC's
best search hit names the category.  The categories from there on are pulled page by
page, their replies land as a table, and the intact listings among them are merged into
the catalog, whose unsplit paths are then split.  Every step writes a new version of its
table, so a run that breaks off can be repeated: what has landed isn't fetched again.

Run: ``python -m shelfline.plans.resume <data_dir> <catalog> <out_dir> <api address>``,
with the API key in the environment variable ``PRODUCT_API_KEY``.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import merge
from shelfline.operators.listings import intact_pages
from shelfline.operators.search import resume_categories
from shelfline.operators.staging import refresh_rejects, staged_rows
from shelfline.operators.taxonomy import TAXONOMY_COLUMNS, load_taxonomy
from shelfline.sources import sinks, tables
from shelfline.sources.paged_api import Fetch, http_fetch, land_pages


def next_run(pages: DataFrame) -> int:
    return (pages.agg(F.max("run_id")).first()[0] or 0) + 1


def run(spark: SparkSession, data_dir: str, catalog: DataFrame, out_dir: str, fetch: Fetch, run_id: int | None = None,
        tasks: int | None = None, pause: float = 0.0) -> DataFrame:
    """Pull the categories still due through ``fetch`` and merge them; returns the new catalog version as written.

    ``data_dir`` holds tree_replies, search_replies and the item_pages of earlier runs.  A category whose listing isn't
    intact adds nothing; items without a key that the merge reads are kept aside in ``rejects``.
    """
    run_id = next_run(tables.item_pages(spark, data_dir)) if run_id is None else run_id
    taxonomy_dir = sinks.replace_table(load_taxonomy(tables.tree_replies(spark, data_dir)), os.path.join(out_dir, "taxonomy"))
    taxonomy = spark.read.parquet(taxonomy_dir).select(*TAXONOMY_COLUMNS)
    due = resume_categories(taxonomy, catalog, tables.search_replies(spark, data_dir))
    landed = land_pages(due, fetch, run_id, os.path.join(out_dir, "item_pages"), tasks, pause)
    intact = intact_pages(landed)
    sinks.write_version(refresh_rejects(landed, intact), os.path.join(out_dir, "rejects"))
    merged = merge.backfill_levels(merge.upsert_by_sku(catalog, staged_rows(landed, None, intact)))
    path = sinks.write_version(merged, os.path.join(out_dir, "catalog"))
    return spark.read.schema(tables.CATALOG).parquet(path)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder with tree_replies, search_replies and item_pages (.parquet)")
    parser.add_argument("catalog_path", help="the catalog to continue from (Parquet)")
    parser.add_argument("out_dir")
    parser.add_argument("address", help="the API's address, such as https://api.example")
    parser.add_argument("--tasks", type=int, default=1, help="categories asked for at a time")
    parser.add_argument("--pause", type=float, default=1.0, help="seconds a task waits after each category")
    args = parser.parse_args(argv)
    from shelfline.session import build_session

    spark = build_session()
    catalog = spark.read.schema(tables.CATALOG).parquet(args.catalog_path)
    run(spark, args.data_dir, catalog, args.out_dir, http_fetch(args.address, os.environ["PRODUCT_API_KEY"]), None, args.tasks, args.pause)


if __name__ == "__main__":
    main()
