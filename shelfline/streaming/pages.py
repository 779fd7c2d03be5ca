"""Streams over landed item pages: replay removal, hourly counts and stock alerts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.scalars import IN_STOCK_WORDS, in_stock_flag
from shelfline.operators.listings import PAGE_KEY
from shelfline.operators.ordered import with_previous
from shelfline.operators.variant import field, is_object, json_value
from shelfline.session import checkpoint_dir
from shelfline.sources.tables import ITEM_PAGES, column_names
from shelfline.streaming.batches import latest_batch, read_batches, write_batch


def read_landed_pages(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ITEM_PAGES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def _run(query, await_all: bool = True):
    if await_all:
        query.awaitTermination()
    return query


def replay_dedup_stream(spark: SparkSession, landing_dir: str, clean_dir: str, checkpoint: str,
                        files_per_trigger: int | None = None):
    """Land each distinct page reply once into ``clean_dir``; later replays emit nothing.

    The set of seen page keys lives in the streaming state store (one small
    row per key, partitioned by key), so a replay landing at any later
    time, even after a restart, is recognised.  The Parquet file sink
    commits each batch once.
    """
    pages = read_landed_pages(spark, landing_dir, files_per_trigger).dropDuplicates(PAGE_KEY)
    q = (pages.writeStream.format("parquet").option("path", clean_dir).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    return _run(q)


def page_counts(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per page row: 1 page, its item objects and in-stock items (unreadable pages: 0 items)."""
    items = F.filter(F.try_variant_get(json_value("body"), "$.items", "array<variant>"), is_object)
    flags = F.transform(items, lambda x: in_stock_flag(field(x, "stock", "string")))
    return pages.select(
        "fetched_at", "landed_at", *PAGE_KEY, *keep,
        F.coalesce(F.size(items), F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce(F.aggregate(flags, F.lit(0).cast("bigint"), lambda a, b: a + b), F.lit(0)).cast("bigint").alias("n_in_stock"),
    )


def hourly_counts(pages: DataFrame, time_col: str = "fetched_at") -> DataFrame:
    w = F.window(time_col, "1 hour")
    return pages.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("pages"), F.sum("n_items").alias("items"), F.sum("n_in_stock").alias("in_stock"))


def hourly_pull_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                       files_per_trigger: int | None = None):
    """Hourly page, item and in-stock counts by fetch time, late pages included.

    No watermark: an hour stays open for pages landing arbitrarily late, so
    the state holds one row per hour (small) plus the seen page keys.  Each
    trigger writes the complete table as a new version named by batch id.
    """
    from shelfline.sources import sinks

    pages = read_landed_pages(spark, landing_dir, files_per_trigger).dropDuplicates(PAGE_KEY)
    counts = hourly_counts(page_counts(pages)).select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"), "pages", "items", "in_stock")

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_version(batch, out_dir, f"{batch_id:020d}")

    q = (counts.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _run(q)


def watermarked_pull_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                            lateness: str = "2 hours", files_per_trigger: int | None = None):
    """Hourly counts with a lateness bound: a window is emitted once the
    watermark (max fetch time seen minus ``lateness``) passes its end, and
    pages arriving after that are dropped.  State stays bounded: closed
    windows and old page keys are evicted."""
    pages = read_landed_pages(spark, landing_dir, files_per_trigger) \
        .withColumn("event_time", F.col("fetched_at").cast("timestamp")) \
        .withWatermark("event_time", lateness) \
        .dropDuplicatesWithinWatermark(PAGE_KEY)
    counts = hourly_counts(page_counts(pages, keep=("event_time",)), "event_time").select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"), "pages", "items", "in_stock")
    q = (counts.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    return _run(q)


ALERT_SCHEMA = ("item_id bigint, run_id bigint, category_id string, page_no int, position int, "
                "fetched_at timestamp_ntz, landed_at timestamp_ntz, from_flag int, to_flag int")
LANDING = ["landed_at", "fetched_at", "category_id", "page_no", "run_id", "position"]


def sighting_rows(pages: DataFrame) -> DataFrame:
    """Item sightings of every readable page (listing completeness not awaited)."""
    items = F.try_variant_get(json_value("body"), "$.items", "array<variant>")
    return pages.select("run_id", "category_id", "page_no", "fetched_at", "landed_at",
                        F.posexplode(items).alias("pos", "item")).select(
        field(F.col("item"), "itemId", "bigint").alias("item_id"), "run_id", "category_id", "page_no",
        (F.col("pos") + 1).cast("int").alias("position"), "fetched_at", "landed_at",
        F.when(field(F.col("item"), "stock", "string").isin(IN_STOCK_WORDS), 1).otherwise(0).cast("int").alias("flag"),
    ).where(F.col("item_id").isNotNull())


def flag_changes(sightings: DataFrame, last: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Alerts among ``sightings``, and every seen item's last flag; ``last`` (item_id, flag) is what was known before.

    Each sighting is compared with the item's previous one in landing order, and its first with ``last``.
    """
    followed = with_previous(sightings, ["item_id"], LANDING, "flag", F.date_trunc("hour", F.col("landed_at"))).checkpoint(eager=True)
    newest = followed.groupBy("item_id").agg(F.max_by("flag", "seq").alias("flag"))
    changed = followed.where("previous.flag <> flag").withColumn("from_flag", F.col("previous.flag"))
    if last is not None:
        first = followed.where("seq = 1").join(last.withColumnRenamed("flag", "from_flag"), "item_id").where("from_flag <> flag")
        changed = changed.unionByName(first)
        newest = newest.unionByName(last.join(newest, "item_id", "left_anti"))
    return changed.withColumn("to_flag", F.col("flag")).select(*column_names(ALERT_SCHEMA)), newest


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts delivered so far, each once."""
    found = read_batches(spark, os.path.join(out_dir, "alerts"))
    return spark.createDataFrame([], ALERT_SCHEMA) if found is None else found


def stock_alert_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                       files_per_trigger: int | None = None):
    """Alert when a landed page shows an item's in-stock flag changed since its previous sighting.

    The state is a stored table with the last flag of each item.  A repeated batch writes a new attempt, and
    :func:`read_alerts` takes one attempt of each batch.  Sightings are ordered by landing, then fetch time, category,
    page, run and position; steps must arrive in the order of landing.
    """
    checkpoint_dir(spark)
    alerts_dir, flags_dir = (os.path.join(out_dir, n) for n in ("alerts", "flags"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        alerts, flags = flag_changes(sighting_rows(batch), latest_batch(spark, flags_dir, batch_id))
        write_batch(alerts, alerts_dir, batch_id)
        write_batch(flags, flags_dir, batch_id)

    pages = read_landed_pages(spark, landing_dir, files_per_trigger).dropDuplicates(PAGE_KEY)
    return _run(pages.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
