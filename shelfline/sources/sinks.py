"""Writers for job outputs.

* Replace: write a new version of a table (taxonomy, staging); readers
  take the newest.
* Append: add rows to a history table (products, trending), creating it
  when absent.
* Versioned: each new catalog is written to a new version folder; readers
  take the newest version that finished (has ``_SUCCESS``).  Spark cannot
  overwrite a Parquet table it is reading, and a half-written version is
  never visible.
* CSV export with a header; nested values must already be JSON text.

Nothing is ever deleted or overwritten: every write goes to a folder that
did not exist before (a new version, or a new attempt of a streaming
batch), so a retried or replayed write leaves earlier output in place and
readers pick the newest finished folder.  Write errors are not caught: a
failed write fails the job.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession


def replace_table(df: DataFrame, table_dir: str) -> str:
    """Make ``df`` the current content of the table: a new version; returns its folder."""
    return write_version(df, table_dir)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def export_csv(df: DataFrame, export_dir: str) -> str:
    """CSV with a header row, as a new export folder under ``export_dir``; returns it.
    NULL stays distinguishable from '' (an unquoted against a quoted empty field)."""
    from shelfline.operators.csv_export import write_products_csv

    path = f"{export_dir.rstrip('/')}/v={time.time_ns():020d}"
    write_products_csv(df, path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def list_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Finished version folders of a versioned table, oldest first."""
    fs, root, jvm = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    names = []
    for status in fs.listStatus(root):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith("v=") and \
                fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
            names.append(p.toString())
    return sorted(names)


def write_version(df: DataFrame, table_dir: str, version: str | None = None) -> str:
    """Write ``df`` as a new version of the table; returns the version folder.

    ``version`` leads the folder name (a streaming batch passes its batch id,
    so versions sort by batch; a replayed batch adds a later attempt of the
    same batch); by default it is a time stamp.
    """
    stamp = f"{time.time_ns():020d}"
    tag = stamp if version is None else f"{version}-{stamp}"
    path = f"{table_dir.rstrip('/')}/v={tag}"
    df.write.mode("errorifexists").parquet(path)
    return path


def version_key(path: str) -> int:
    """The leading number of a version folder name (batch id or time stamp)."""
    return int(path.rsplit("v=", 1)[1].split("-", 1)[0])


def read_latest(spark: SparkSession, table_dir: str, schema: str) -> DataFrame | None:
    versions = list_versions(spark, table_dir)
    if not versions:
        return None
    return spark.read.schema(schema).parquet(versions[-1])
