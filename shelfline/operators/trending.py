"""Trending snapshots: ranked rows and the reports built on them.

A snapshot reply is ``{"time", "items": [item]}``; array order is the
trending order.  Rank and list length come from ``posexplode`` and
``size`` of the array, so a snapshot is ranked inside its own row with no
shuffle.  Items lacking itemId, parentItemId, name or categoryPath are
quarantined after ranking, so ranks may have gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.scalars import FEED_SITE, minute_stamp, sku_number, text_key, wall_micros
from shelfline.operators.sequence import consecutive_ids
from shelfline.session import checkpoint_dir
from shelfline.operators.staging import TRENDING_REQUIRED
from shelfline.operators.variant import field, json_text, json_value, missing_keys

# (column, JSON key type) of the stored trending columns after the three
# derived ones; nested values are stored as JSON text.
TRENDING_FIELDS = [
    ("itemId", "bigint"), ("parentItemId", "bigint"), ("msrp", "decimal(12,2)"),
    ("salePrice", "decimal(12,2)"), ("upc", "string"), ("shortDescription", "string"),
    ("brandName", "string"), ("thumbnailImage", "string"), ("mediumImage", "string"),
    ("largeImage", "string"), ("productTrackingUrl", "string"), ("ninetySevenCentShipping", "boolean"),
    ("standardShipRate", "decimal(12,2)"), ("size", "string"), ("marketplace", "boolean"),
    ("shipToStore", "boolean"), ("freeShipToStore", "boolean"), ("modelNumber", "string"),
    ("productUrl", "string"), ("customerRating", "string"), ("numReviews", "int"),
    ("customerRatingImage", "string"), ("categoryNode", "string"), ("rhid", "string"),
    ("bundle", "boolean"), ("clearance", "boolean"), ("preOrder", "boolean"), ("stock", "string"),
    ("attributes", "json"), ("addToCartUrl", "string"), ("freeShippingOver35Dollars", "boolean"),
    ("giftOptions", "json"), ("imageEntities", "json"), ("offerType", "string"),
    ("isTwoDayShippingEligible", "boolean"), ("availableOnline", "boolean"), ("gender", "string"),
]

TRENDING_COLUMNS = ["snapshot_id", "name", "rank", "totalProducts", "timeStamp"] + [c for c, _ in TRENDING_FIELDS]


def ranked_items(replies: DataFrame) -> DataFrame:
    """One row per item of every readable, non-empty snapshot (replays once), before rejection."""
    snaps = replies.dropDuplicates(["snapshot_id"])
    items = F.try_variant_get(json_value("body"), "$.items", "array<variant>")
    parsed = snaps.select("snapshot_id", "fetched_at", items.alias("items")).where(F.size("items") > 0)
    return parsed.select(
        "snapshot_id", "fetched_at", F.size("items").cast("int").alias("totalProducts"),
        F.posexplode("items").alias("pos", "item"),
    ).withColumn("rank", (F.col("pos") + 1).cast("int")).drop("pos")


def _project(items: DataFrame) -> DataFrame:
    item = F.col("item")
    cols = []
    for name, type_ in TRENDING_FIELDS:
        cols.append((json_text(item, name) if type_ == "json" else field(item, name, type_)).alias(name))
    return items.select(
        "snapshot_id", field(item, "name", "string").alias("name"), "rank", "totalProducts",
        minute_stamp("fetched_at").alias("timeStamp"), *cols, "fetched_at",
    )


def trending_rows(replies: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    """Stored trending rows of every snapshot (rejected items excluded)."""
    items = ranked_items(replies).withColumn("missing_keys", missing_keys(F.col("item"), TRENDING_REQUIRED))
    rows = _project(items.where(F.size("missing_keys") == 0))
    return rows if keep_fetched_at else rows.select(*TRENDING_COLUMNS)


def trending_rejects(replies: DataFrame) -> DataFrame:
    """Trending items lacking a required key, with the missing key names."""
    items = ranked_items(replies).withColumn("missing_keys", missing_keys(F.col("item"), TRENDING_REQUIRED))
    return items.where(F.size("missing_keys") > 0).select(
        F.lit("trending").alias("profile"), F.lit(None).cast("bigint").alias("run_id"),
        F.lit(None).cast("string").alias("category_id"), F.lit(None).cast("int").alias("page_no"),
        "snapshot_id", F.col("rank").alias("position"),
        field(F.col("item"), "itemId", "bigint").alias("item_id"), "missing_keys")


def snapshot_sequence(rows: DataFrame) -> DataFrame:
    """Snapshots having at least one trending row, numbered 1..n by fetched_at then snapshot_id.

    One row per snapshot (never the item rows); the numbering uses the
    distributed consecutive-id assignment rather than a global window.
    """
    snaps = rows.groupBy("snapshot_id").agg(F.min("fetched_at").alias("fetched_at"))
    return consecutive_ids(snaps, ["fetched_at", "snapshot_id"], 1, "seq")


def _item_presence(rows: DataFrame) -> DataFrame:
    """One row per snapshot and item with its best rank there and the snapshot's sequence number.

    The narrow presence table is stored once, so numbering the snapshots
    and the reports that follow read it instead of re-parsing replies.
    """
    checkpoint_dir(rows.sparkSession)
    pres = rows.groupBy("snapshot_id", "itemId").agg(
        F.min("rank").alias("rank"), F.min("fetched_at").alias("fetched_at")).checkpoint(eager=True)
    seq = snapshot_sequence(pres)
    return pres.where(F.col("itemId").isNotNull()).drop("fetched_at").join(seq, "snapshot_id")


def trending_rank_changes(replies: DataFrame) -> DataFrame:
    rows = trending_rows(replies, keep_fetched_at=True)
    pres = _item_presence(rows)
    prev = pres.select("itemId", (F.col("seq") + 1).alias("seq"), F.col("rank").alias("prev_rank"))
    return pres.join(prev, ["itemId", "seq"], "left").select(
        "snapshot_id", F.col("itemId").alias("item_id"), "rank", "prev_rank",
        (F.col("prev_rank") - F.col("rank")).cast("int").alias("rank_change"))


def trending_streaks(replies: DataFrame) -> DataFrame:
    rows = trending_rows(replies, keep_fetched_at=True)
    pres = _item_presence(rows)
    # consecutive sequence numbers share seq - row_number within the item (gaps-and-islands)
    w = Window.partitionBy("itemId").orderBy("seq")
    islands = pres.withColumn("grp", F.col("seq") - F.row_number().over(w))
    streaks = islands.groupBy("itemId", "grp").agg(F.count(F.lit(1)).alias("len"))
    longest = streaks.groupBy("itemId").agg(F.max("len").cast("int").alias("longest_streak"))
    summary = pres.groupBy("itemId").agg(
        F.count(F.lit(1)).alias("appearances"), F.min("rank").cast("int").alias("best_rank"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
    return summary.join(longest, "itemId").select(
        F.col("itemId").alias("item_id"), "appearances", "longest_streak", "best_rank", "first_seen", "last_seen")


def trending_brand_share(replies: DataFrame) -> DataFrame:
    rows = trending_rows(replies, keep_fetched_at=True)
    key = text_key("brandName")
    keyed = rows.select(F.to_date("fetched_at").alias("day"),
                        F.when(F.length(key) > 0, key).alias("brand_key"))
    per = keyed.groupBy("day", "brand_key").agg(F.count(F.lit(1)).alias("slots"))
    return per.withColumn("share", F.col("slots") / F.sum("slots").over(Window.partitionBy("day"))) \
        .select("day", "brand_key", "slots", "share")


def trending_catalog_gaps(replies: DataFrame, catalog: DataFrame, site: int = FEED_SITE) -> DataFrame:
    rows = trending_rows(replies, keep_fetched_at=True)
    pres = _item_presence(rows)
    skus = catalog.where(F.col("site_type_id") == site).select(sku_number("sku").alias("itemId")) \
        .where(F.col("itemId").isNotNull())
    gaps = pres.join(skus, "itemId", "left_anti")
    return gaps.groupBy("itemId").agg(F.count(F.lit(1)).alias("appearances"),
                                      F.min("fetched_at").alias("first_seen")) \
        .select(F.col("itemId").alias("item_id"), "appearances", "first_seen")


def trending_price_gap(replies: DataFrame, catalog: DataFrame, site: int = FEED_SITE) -> DataFrame:
    rows = trending_rows(replies, keep_fetched_at=True).where(
        F.col("itemId").isNotNull() & F.col("salePrice").isNotNull())
    latest = rows.groupBy("itemId").agg(F.min_by(
        F.col("salePrice"),
        F.struct((-wall_micros("fetched_at")).alias("t"),
                 (-F.col("snapshot_id")).alias("s"), F.col("rank"))).alias("trending_price"))
    cat = catalog.where((F.col("site_type_id") == site) & F.col("price").isNotNull()).select(
        F.col("id").alias("catalog_id"), sku_number("sku").alias("itemId"), F.col("price").alias("catalog_price"))
    j = latest.join(cat, "itemId")
    gap = (F.col("trending_price") - F.col("catalog_price")).cast("decimal(13,2)")
    return j.select(
        F.col("itemId").alias("item_id"), "catalog_id", "trending_price", "catalog_price", gap.alias("gap"),
        F.when(F.col("catalog_price") != 0, gap.cast("double") / F.col("catalog_price").cast("double") * 100)
        .alias("gap_pct"))
