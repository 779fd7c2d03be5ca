"""Trending snapshot job: rank every snapshot's items and append them to the history table.

The history table is partitioned by snapshot date; rejected items go to
``rejects`` with their missing keys.

Run: ``python -m shelfline.plans.trending <trend_replies.parquet> <out_dir>``.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.trending import TRENDING_COLUMNS, trending_rejects, trending_rows
from shelfline.sources import sinks, tables


def run(spark: SparkSession, replies_path: str, out_dir: str) -> DataFrame:
    replies = tables.read_table(spark, replies_path, "trend_replies")
    sinks.append_table(trending_rejects(replies), os.path.join(out_dir, "rejects"))
    rows = trending_rows(replies).withColumn("day", F.substring("timeStamp", 1, 10))
    batch = sinks.write_version(rows, os.path.join(out_dir, "trending_batch"))
    written = spark.read.parquet(batch)
    sinks.append_table(written, os.path.join(out_dir, "trending"), partition_by=["day"])
    return written.select(*TRENDING_COLUMNS)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("replies_path")
    parser.add_argument("out_dir")
    args = parser.parse_args(argv)
    from shelfline.session import build_session

    run(build_session(), args.replies_path, args.out_dir)


if __name__ == "__main__":
    main()
