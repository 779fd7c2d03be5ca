"""Stages of the corpus pipeline on small documents made up for the tests."""

import corpus_pipeline

A, B, C = ("".join(f"{letter}{k} " for k in range(40)) for letter in "abc")


def test_one_of_each_group_stays_where_ids_repeat(spark):
    rows = [(3, A), (5, A), (5, B), (7, B), (7, B + "more"), (8, C), (8, C), (8, C + "more"), (None, A), (None, "alone"), (9, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    of_c = [r for r in kept if r[0] == 8]
    assert len(of_c) == 1
    assert sorted((r for r in kept if r[0] != 8), key=str) == sorted([(3, A), (5, B), (None, "alone"), (9, None), (9, "")], key=str)


def test_texts_are_shuffled_once_to_keep_one_of_each_group(spark):
    docs = spark.createDataFrame([(3, A), (5, A), (8, C), (8, C)], "doc_id bigint, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 2  # one for each side of the join


def test_short_benchmark_items_drop_documents_only_if_telling(spark, tmp_path):
    items = [(1, "the"), (2, "Of course!"), (3, "seven green owls sing twice"), (4, "世界上最高的山峰是哪一座"), (5, " ".join("klmnopqrstuv")), (6, None), (7, "été à la mer")]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = ["the end, of course", "Then seven green owls sing twice.", "问: 世界上最高的山峰是哪一座?", "j k l m n o p q r s t u", "un été à la mer", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()) == [0, 4, 5]
