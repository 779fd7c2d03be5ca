"""Refresh: merge one run's listings into the catalog, then split unsplit category paths.

Steps: write the taxonomy of the newest valid tree fetched at or before
the run's first page (else the oldest valid one); stage the run's intact
listings, quarantining rejected items; upsert the staged items by SKU;
fill the path levels of unsplit site rows; write the result as a new
catalog version.  Write errors fail the run.  A second run over its own
output changes nothing.

Run: ``python -m shelfline.plans.refresh <data_dir> <catalog_dir> <out_dir> [--run RUN]``.
"""

from __future__ import annotations

import argparse
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import merge
from shelfline.operators.listings import intact_pages
from shelfline.operators.staging import refresh_rejects, staged_rows
from shelfline.operators.taxonomy import TAXONOMY_COLUMNS, numbered_nodes, valid_trees
from shelfline.sources import sinks, tables


def tree_for_run(trees: DataFrame, pages: DataFrame, run_id: int) -> DataFrame:
    """Tree replies narrowed to the one that serves ``run_id``."""
    start = pages.where(F.col("run_id") == run_id).agg(F.min("fetched_at")).first()[0]
    valid = valid_trees(trees).select("run_id", "fetched_at")
    before = valid.where(F.col("fetched_at") <= F.lit(start)).agg(
        F.max_by(F.struct("fetched_at", "run_id"), F.struct("fetched_at", "run_id")).alias("k"))
    oldest = valid.agg(F.min_by(F.struct("fetched_at", "run_id"), F.struct("fetched_at", "run_id")).alias("k"))
    pick = before.first()["k"] or oldest.first()["k"]
    if pick is None:
        return trees.where(F.lit(False))
    return trees.where((F.col("run_id") == pick["run_id"]) & (F.col("fetched_at") == pick["fetched_at"]))


def first_run(pages: DataFrame) -> int | None:
    return pages.agg(F.min("run_id")).first()[0]


def refreshed_catalog(catalog: DataFrame, pages: DataFrame, run_id: int,
                      intact: DataFrame | None = None) -> DataFrame:
    staged = staged_rows(pages, [run_id], intact)
    return merge.backfill_levels(merge.upsert_by_sku(catalog, staged))


def run(spark: SparkSession, data_dir: str, catalog_path: str, out_dir: str, run_id: int | None = None) -> DataFrame:
    """Run one refresh; returns the new catalog version as written."""
    trees = tables.tree_replies(spark, data_dir)
    pages = tables.item_pages(spark, data_dir)
    catalog = spark.read.schema(tables.CATALOG).parquet(catalog_path)
    run_id = first_run(pages) if run_id is None else run_id
    if run_id is not None:
        taxonomy = numbered_nodes(tree_for_run(trees, pages, run_id)).select(*TAXONOMY_COLUMNS)
        sinks.replace_table(taxonomy, os.path.join(out_dir, "taxonomy"))
        run_pages = pages.where(F.col("run_id") == run_id)
        # the run's intact pages feed both the rejects and the staging: parse and check them once
        intact = intact_pages(run_pages).persist(StorageLevel.MEMORY_AND_DISK)
        sinks.append_table(refresh_rejects(run_pages, intact), os.path.join(out_dir, "rejects"))
        nxt = refreshed_catalog(catalog, run_pages, run_id, intact)
    else:
        nxt = merge.backfill_levels(catalog)
    path = sinks.write_version(nxt, os.path.join(out_dir, "catalog"))
    if run_id is not None:
        intact.unpersist()
    return spark.read.schema(tables.CATALOG).parquet(path)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder with tree_replies.parquet and item_pages.parquet")
    parser.add_argument("catalog_path", help="the current catalog (Parquet)")
    parser.add_argument("out_dir")
    parser.add_argument("--run", type=int, default=None)
    args = parser.parse_args(argv)
    from shelfline.session import build_session

    run(build_session(), args.data_dir, args.catalog_path, args.out_dir, args.run)


if __name__ == "__main__":
    main()
