"""Keep the catalog current as item pages land, in bounded steps.

The state is one row per item: its first-landed and its newest sighting.  Both are
minima, so sightings may be added in any order and in any number of steps; the catalog
is always the starting catalog merged with the state, ids of inserted rows included.

Each micro-batch (``foreachBatch``) does three things, every write going to a new attempt
folder of the batch (``batch=<id>/a=<attempt>``); readers take the newest finished attempt
of each batch, so a replayed batch supersedes its earlier attempt and nothing is ever
overwritten:

1. store the page replies not seen before, with a few facts on each (``state/pages``);
2. find listings that became intact with these pages, judged by the facts on all their
   pages so far (``state/applied``), and keep aside items without a required key (``state/rejects``);
3. merge their items into the state (``state/items``) and write the next catalog version (``catalog/v=<batch>``).

Bodies are read for new pages and newly intact listings only.  State and catalog are written whole: a plain table has
no row-level update.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.scalars import FEED_SITE
from shelfline.operators import merge
from shelfline.operators.listings import LISTING_KEY, PAGE_KEY, listing_status, parse_pages
from shelfline.operators.staging import refresh_rejects, staged_rows
from shelfline.sources import sinks
from shelfline.sources.tables import CATALOG, ITEM_PAGES, column_names
from shelfline.streaming.batches import latest_batch, read_batches, write_batch
from shelfline.streaming.pages import read_landed_pages


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, start_catalog: DataFrame, state_dir: str,
                catalog_dir: str, site: int = FEED_SITE) -> None:
    pages_dir, applied_dir, items_dir, rejects_dir = (os.path.join(state_dir, n) for n in ("pages", "applied", "items", "rejects"))

    new_pages = batch.dropDuplicates(PAGE_KEY)
    seen = read_batches(spark, pages_dir, batch_id, inclusive=False)
    if seen is not None:
        new_pages = new_pages.join(seen.select(*PAGE_KEY), PAGE_KEY, "left_anti")
    known = parse_pages(new_pages).select(*column_names(ITEM_PAGES), "is_json", F.col("items").isNotNull().alias("has_items"), "total_pages",
                                          F.coalesce(F.size("items"), F.lit(0)).alias("n_items"), F.lit(batch_id).cast("bigint").alias("step"))
    touched = spark.read.parquet(write_batch(known, pages_dir, batch_id)).select(*LISTING_KEY).distinct()

    facts = read_batches(spark, pages_dir, batch_id, inclusive=True).drop("body").join(touched, LISTING_KEY, "left_semi")
    intact = listing_status(facts).where("intact").select(*LISTING_KEY, "pages_expected")
    done = read_batches(spark, applied_dir, batch_id, inclusive=False)
    if done is not None:
        intact = intact.join(done, LISTING_KEY, "left_anti")
    newly = spark.read.parquet(write_batch(intact, applied_dir, batch_id))

    steps = sorted(r.step for r in facts.join(newly, LISTING_KEY, "left_semi").select("step").distinct().collect())
    states = latest_batch(spark, items_dir, batch_id)
    if steps:
        stored = read_batches(spark, pages_dir, batch_id, inclusive=True, first=steps[0]).where(F.col("step").isin(steps))
        # Stored pages are distinct and judged already, so their bodies are neither shuffled nor stored again.
        counted = stored.select(*column_names(ITEM_PAGES)).join(newly, LISTING_KEY).where("page_no between 1 and pages_expected")
        listed = parse_pages(counted).drop("body", "doc", "pages_expected")
        write_batch(refresh_rejects(stored, listed), rejects_dir, batch_id)
        more = merge.item_states(merge.merge_source(staged_rows(stored, None, listed)))
        states = spark.read.parquet(write_batch(more if states is None else merge.merge_states(states, more), items_dir, batch_id))
    elif batch_id > 0:
        return
    catalog = start_catalog if states is None else merge.merge_versions(start_catalog, merge.state_versions(states), site)
    sinks.write_version(merge.backfill_levels(catalog, site), catalog_dir, f"{batch_id:020d}")


def refresh_stream(spark: SparkSession, landing_dir: str, start_catalog_path: str, out_dir: str, checkpoint: str,
                   files_per_trigger: int | None = None, site: int = FEED_SITE) -> DataFrame:
    """Run the stream over everything landed so far; returns the newest catalog version."""
    start = spark.read.schema(CATALOG).parquet(start_catalog_path)
    state_dir = os.path.join(out_dir, "state")
    catalog_dir = os.path.join(out_dir, "catalog")
    pages = read_landed_pages(spark, landing_dir, files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, batch_id, start, state_dir, catalog_dir, site)

    q = (pages.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    latest = sinks.read_latest(spark, catalog_dir, CATALOG)
    return latest if latest is not None else merge.backfill_levels(start, site)
