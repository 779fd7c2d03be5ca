"""From raw documents to token ids: five filters and transformations, each over all that the one before kept.

    python corpus_pipeline.py FOLDER

FOLDER holds documents, labels and benchmark as Parquet tables.  Every stage's
output is written to the session's shared checkpoint folder and reread.  All
but the last return the documents' own columns.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import byte_pairs, decontaminate, ngram_join, repeats, toxicity
from shelfline.llm.labelled import fold, labelled
from shelfline.operators.graph import stored

TELLING = 5
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
#: A word, or two characters of a script that puts no spaces between words.
WORD = rf"[{UNSPACED}]{{1,2}}|[a-zA-Z0-9[^\x00-\x7F]&&[^{UNSPACED}]]+"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below their language's threshold for toxic text; the score is learnt from labels."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    known = labelled(docs, labels, "toxic", fold(3) != 1)
    return toxicity.toxicity(docs, known).where("not toxic").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by similar five-word shingles, the one with the smallest doc_id; other texts under the same id stay."""
    others = stored(ngram_join.near_duplicates(docs), "near_duplicates")
    # Repeated rows are removed where the join has dealt them, so that texts are shuffled once.
    key = ["text_key", "row_key"]
    keyed = docs.withColumn("text_key", F.xxhash64("text")).withColumn("row_key", F.xxhash64("doc_id", "text_key"))
    others = others.select("text_key", F.xxhash64("doc_id", "text_key").alias("row_key"))
    return keyed.join(others, key, "left_anti").dropDuplicates([*key, "doc_id", "text"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the strings of 200 bytes that occur more than once; characters cut in two go whole."""
    cut = repeats.remove_repeats(docs, texts=True)
    kept = F.make_valid_utf8(F.col("kept").cast("string"))
    text = F.when(F.col("n_removed") > 0, F.regexp_replace(kept, "\ufffd", "")).otherwise(kept)
    return cut.withColumn("text", text).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten-word passage of a benchmark item, or all of a shorter item.

    Items of fewer than TELLING words are left out: as common phrases they say nothing about a document's origin.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontaminate.contamination(docs, benchmark.where(F.regexp_count("text", F.lit(WORD)) >= TELLING))
    return found.where(F.size("hits") == 0).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with ids (little-endian unsigned 32-bit token ids), n_tokens, and whether the ids decode to the text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks)
    whole = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select(*docs.columns, "ids", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), whole.alias("lossless"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs


if __name__ == "__main__":
    from shelfline.session import build_session

    run(build_session(), sys.argv[1]).drop("ids").show()
