"""Outputs of micro-batches as attempt folders, so that a repeated batch replaces its earlier attempt for readers."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession


def write_batch(df: DataFrame, folder: str, batch_id: int) -> str:
    """Write a new attempt of this batch's output; returns its folder."""
    path = os.path.join(folder, f"batch={batch_id:020d}", f"a={time.time_ns():020d}")
    df.write.mode("errorifexists").parquet(path)
    return path


def read_batches(spark: SparkSession, folder: str, upto: int | None = None, inclusive: bool = False, first: int = 0) -> DataFrame | None:
    """Union of the newest finished attempt of each batch from ``first`` on, below ``upto`` (or up to it; without it, of all)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    paths = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("batch="):
            n = int(name.split("=", 1)[1])
            if n >= first and (upto is None or n < upto or (inclusive and n == upto)):
                attempts = sorted(a.getPath().toString() for a in fs.listStatus(st.getPath())
                                  if a.isDirectory() and a.getPath().getName().startswith("a=")
                                  and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS")))
                if attempts:
                    paths.append(attempts[-1])
    if not paths:
        return None
    return spark.read.parquet(*paths)


def latest_batch(spark: SparkSession, folder: str, before: int) -> DataFrame | None:
    """The newest finished output of a batch below ``before``."""
    for batch_id in range(before - 1, -1, -1):
        found = read_batches(spark, folder, batch_id, inclusive=True, first=batch_id)
        if found is not None:
            return found
    return None
