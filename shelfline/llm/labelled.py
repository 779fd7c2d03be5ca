"""Labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def _agreed(labels: DataFrame, label: str, allowed: Column) -> DataFrame:
    """doc_id and y (0 or 1) of the allowed labels; ids with contradicting labels are left out."""
    return labels.where(allowed & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.min(label).alias("y"), F.max(label).alias("z")) \
        .where("y = z").select("doc_id", F.col("y").cast("int").alias("y"))


def labelled(documents: DataFrame, labels: DataFrame, label: str, allowed: Column) -> DataFrame:
    """Every document with an allowed label: its own columns and y (0 or 1).

    Labels grow with the documents, so they are merged with them instead of being sent whole to every task.
    """
    return documents.where(allowed).join(_agreed(labels, label, allowed).hint("merge"), "doc_id")


def training_sample(documents: DataFrame, labels: DataFrame, label: str, allowed: Column, most: int) -> DataFrame:
    """At most ``most`` rows of each class, in an order drawn by hash: the documents' columns and y (0 or 1).

    The sample's ids are few by that limit, so they go to the documents instead of the reverse.
    """
    agreed = _agreed(labels, label, allowed)
    few = [agreed.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for y in (0, 1)]
    return documents.join(F.broadcast(few[0].unionByName(few[1])), "doc_id")
