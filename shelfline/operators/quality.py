"""Per-run data-quality summary of the landed item pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators import listings
from shelfline.operators.staging import REFRESH_REQUIRED
from shelfline.operators.variant import field, missing_keys


def quality_report(pages: DataFrame, lateness_minutes: int = 60) -> DataFrame:
    """One row per run: replays, bad pages, dropped listings, rejected items, missing values, late pages.

    Each reply is parsed once, in the scan, into a few numbers.  Every figure is a
    map-side combined aggregate of these keyed by run; the per-run results (one row
    each) are joined on run_id.
    """
    raw_counts = pages.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"))
    items = listings.item_objects()
    having = lambda test: F.size(F.filter(items, test))
    facts = listings.page_facts(
        pages, objects=F.size(items), rejected=having(lambda x: F.size(missing_keys(x, REFRESH_REQUIRED)) > 0),
        no_upc=having(lambda x: field(x, "upc", "string").isNull()), no_price=having(lambda x: field(x, "salePrice", "decimal(12,2)").isNull()))
    late = F.col("landed_at") > F.col("fetched_at") + F.make_dt_interval(mins=F.lit(lateness_minutes))
    page_stats = facts.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum((~F.col("is_json") | ~F.col("has_items")).cast("bigint")).alias("bad_pages"),
        F.sum(late.cast("bigint")).alias("late_pages"),
    )
    status = listings.listing_status(facts).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("listings"), F.sum((~F.col("intact")).cast("bigint")).alias("dropped_listings"))
    item_stats = listings.counted_pages(facts).groupBy("run_id").agg(
        F.sum("objects").alias("items"), F.sum("rejected").alias("rejected_items"), F.sum("no_upc").alias("no_upc"), F.sum("no_price").alias("no_price"))
    j = raw_counts.join(page_stats, "run_id").join(status, "run_id").join(item_stats, "run_id", "left")
    z = F.lit(0).cast("bigint")
    return j.select(
        "run_id", "pages", (F.col("rows") - F.col("pages")).alias("replayed_rows"),
        F.coalesce("bad_pages", z).alias("bad_pages"), F.coalesce("dropped_listings", z).alias("dropped_listings"),
        "listings", F.coalesce("items", z).alias("items"), F.coalesce("rejected_items", z).alias("rejected_items"),
        F.coalesce("no_upc", z).alias("no_upc"), F.coalesce("no_price", z).alias("no_price"),
        F.coalesce("late_pages", z).alias("late_pages"),
    )
