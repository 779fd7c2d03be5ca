"""Predict an item's top-level menu from its name.

A Spark ML pipeline (JVM-side, distributed): word and word-pair tokens of
the lower-cased name, hashed term frequencies weighted by IDF, and a
multinomial naive Bayes model.  Training examples are the listed items
with a name whose listing category is in the taxonomy, labelled with the
first segment of that category's path.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def menu_examples(items: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """One example per item id: its first sighting's name and its category's top menu."""
    first = items.where(F.col("item_id").isNotNull() & F.col("name").isNotNull()).groupBy("item_id").agg(
        F.min_by(F.struct("name", "category_id"),
                 F.struct("run_id", "fetched_at", "category_id", "page_no", "position")).alias("f"))
    paths = taxonomy.where(F.col("category_id").isNotNull()).groupBy("category_id").agg(
        F.min_by("path", "index").alias("path"))
    return first.select("item_id", F.col("f.name").alias("name"), F.col("f.category_id").alias("category_id")) \
        .join(paths, "category_id").select("item_id", "name", F.split_part("path", F.lit("/"), F.lit(1)).alias("label"))


def menu_pipeline(num_features: int = 1 << 18) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="name", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS tokens FROM __THIS__"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        StringIndexer(inputCol="label", outputCol="y"),
        NaiveBayes(featuresCol="features", labelCol="y", smoothing=0.5, modelType="multinomial"),
    ])


def category_classifier(items: DataFrame, taxonomy: DataFrame, holdout_every: int = 10) -> DataFrame:
    """Train on items whose id is not a multiple of ``holdout_every``; score the others."""
    examples = menu_examples(items, taxonomy)
    held = F.col("item_id") % holdout_every == 0
    model = menu_pipeline().fit(examples.where(~held))
    labels = model.stages[-2].labels
    test = examples.where(held)
    # the indexer is only needed for training; scoring keeps the true label aside
    features = model.stages[:-2]
    bayes = model.stages[-1]
    x = test
    for stage in features:
        x = stage.transform(x)
    out = IndexToString(inputCol="prediction", outputCol="predicted_menu", labels=labels).transform(bayes.transform(x))
    return out.select("item_id", F.col("label").alias("actual_menu"), "predicted_menu")
