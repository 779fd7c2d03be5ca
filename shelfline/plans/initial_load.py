"""Initial load: flatten the category tree and load every intact listing as flat product rows.

Outputs under ``out_dir``: ``taxonomy`` (replaced), ``taxonomy_csv``,
``products`` (appended), ``products_csv`` (export without index) and
``rejects`` (items lacking a required key, with the missing key names).

Run: ``python -m shelfline.plans.initial_load <data_dir> <out_dir>``.
"""

from __future__ import annotations

import argparse
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.listings import intact_pages
from shelfline.operators.staging import initial_products, initial_rejects
from shelfline.operators.taxonomy import load_taxonomy
from shelfline.sources import sinks, tables


def run(spark: SparkSession, tree_path: str, pages_path: str, out_dir: str) -> DataFrame:
    """Run the load; returns the product rows appended by this run (read back from storage)."""
    trees = tables.read_table(spark, tree_path, "tree_replies")
    pages = tables.read_table(spark, pages_path, "item_pages")
    taxonomy = load_taxonomy(trees)
    taxonomy_path = sinks.replace_table(taxonomy, os.path.join(out_dir, "taxonomy"))
    sinks.export_csv(spark.read.parquet(taxonomy_path), os.path.join(out_dir, "taxonomy_csv"))
    # intact pages feed both the rejects and the products: parse and check them once
    intact = intact_pages(pages).persist(StorageLevel.MEMORY_AND_DISK)
    sinks.append_table(initial_rejects(pages, intact), os.path.join(out_dir, "rejects"))
    batch = sinks.write_version(initial_products(pages, intact), os.path.join(out_dir, "products_batch"))
    intact.unpersist()
    written = spark.read.parquet(batch)
    sinks.append_table(written.drop("run_id"), os.path.join(out_dir, "products"))
    sinks.export_csv(written.drop("run_id", "index"), os.path.join(out_dir, "products_csv"))
    return written


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder holding tree_replies.parquet and item_pages.parquet")
    parser.add_argument("out_dir")
    args = parser.parse_args(argv)
    from shelfline.session import build_session

    spark = build_session()
    run(spark, tables.table_path(args.data_dir, "tree_replies"), tables.table_path(args.data_dir, "item_pages"),
        args.out_dir)


if __name__ == "__main__":
    main()
