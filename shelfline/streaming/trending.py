"""Trending history as a stream: ranked rows appended exactly once as snapshot replies land."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfline.operators.trending import trending_rows
from shelfline.sources.tables import TREND_REPLIES


def trending_stream(spark: SparkSession, landing_dir: str, history_dir: str, checkpoint: str,
                    files_per_trigger: int | None = None):
    """Rank each newly landed snapshot and append its rows to ``history_dir``.

    Replayed snapshots are dropped by the state store's record of seen
    snapshot ids; ranking is per reply row, so it needs no other state.
    """
    reader = spark.readStream.schema(TREND_REPLIES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    replies = reader.parquet(landing_dir)
    rows = trending_rows(replies)
    q = (rows.writeStream.format("parquet").option("path", history_dir).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return q
