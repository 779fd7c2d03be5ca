"""Products of other sites matched to this feed's by similar names.

An exact join on sets of words.  Rows with the same words are one name, so however many
share it, it is compared once.  Two different names can only be similar if they share two of
their rarest words (how many count as rare follows from a name's length), so pairs of rare
words find all candidates, and common words never bring names together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.scalars import FEED_SITE, text_key, trimmed_or_null
from shelfline.operators.graph import stored

#: Least similarity as a fraction.
SHARED, OF = 4, 5
#: Words are told apart by how common they are only above one in so many; there are at most so many of those.
COMMON = 10_000


def name_words(name: str) -> Column:
    """Sorted distinct words of a name: runs of letters and numbers, whatever their width and case."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(text_key(name), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))))


def _rare_pairs(names: DataFrame) -> DataFrame:
    """(key, words, pair): the pairs among each name's rarest words.

    Names of n words reach the similarity only with at least SHARED/OF * n words in common.  With words in one order,
    the first n - that + 2 of both names then hold two words in common.
    """
    each = names.select("key", "words", F.explode("words").alias("word"))
    total = each.count()
    common = each.groupBy("word").agg(F.count("*").alias("uses")).where(F.col("uses") * COMMON >= total)
    ranked = each.join(F.broadcast(common), "word", "left").groupBy("key").agg(
        F.first("words").alias("words"), F.array_sort(F.collect_list(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "word"))).alias("ranked"))
    size = F.size("words")
    rare = F.slice(F.col("ranked.word"), F.lit(1), size - F.ceil(size * SHARED / OF).cast("int") + 2)
    return ranked.withColumn("rare", F.array_sort(rare)).select("key", "words", F.posexplode("rare").alias("at", "one"), "rare") \
        .select("key", "words", "one", F.explode(F.slice("rare", F.col("at") + 2, F.size("rare"))).alias("two"))


def _similar(names: DataFrame) -> DataFrame:
    """(feed_key, other_key, similarity) of all different names, one of the feed and one of another site."""
    long_enough = stored(_rare_pairs(names.where(F.size("words") >= SHARED)).join(names.select("key", "in_feed", "in_other"), "key"), "rare_pairs")
    a = long_enough.where("in_feed").select("one", "two", F.col("key").alias("feed_key"), F.col("words").alias("a"))
    b = long_enough.where("in_other").select("one", "two", F.col("key").alias("other_key"), F.col("words").alias("b"))
    near = (F.size("a") * OF >= F.size("b") * SHARED) & (F.size("b") * OF >= F.size("a") * SHARED) & (F.col("feed_key") != F.col("other_key"))
    shared, either = F.size(F.array_intersect("a", "b")), F.size(F.array_union("a", "b"))
    return a.join(b, ["one", "two"]).where(near).withColumn("shared", shared).withColumn("either", either) \
        .where(F.col("shared") * OF >= F.col("either") * SHARED) \
        .select("feed_key", "other_key", (F.col("shared") / F.col("either")).alias("similarity")).distinct()


def similar_name_matches(catalog: DataFrame, site: int = FEED_SITE) -> DataFrame:
    """Pairs of a ``site`` row and another site's row, one of them without a UPC, whose names share 4/5 of their words.

    Returns id, other_id, other_site_type_id and similarity (words in both names by words in either).
    """
    rows = catalog.select("id", "site_type_id", trimmed_or_null("upc").isNull().alias("open"), name_words("name").alias("words")).where(F.size("words") > 0)
    rows = stored(rows.withColumn("key", F.array_join("words", " ")), "name_words")
    names = stored(rows.groupBy("key").agg(F.first("words").alias("words"), F.max(F.col("site_type_id") == site).alias("in_feed"),
                                           F.max(F.col("site_type_id") != site).alias("in_other")), "names")
    same = names.where("in_feed and in_other").select(F.col("key").alias("feed_key"), F.col("key").alias("other_key"), F.lit(1.0).alias("similarity"))
    pairs = stored(same.unionByName(_similar(names)), "similar_names")
    feed = rows.where(F.col("site_type_id") == site).select("id", "open", F.col("key").alias("feed_key"))
    others = rows.where(F.col("site_type_id") != site).select(F.col("id").alias("other_id"), F.col("site_type_id").alias("other_site_type_id"),
                                                             F.col("open").alias("other_open"), F.col("key").alias("other_key"))
    matched = lambda own, other: pairs.join(own, "feed_key").join(other, "other_key").select("id", "other_id", "other_site_type_id", "similarity")
    return matched(feed.where("open"), others).unionByName(matched(feed.where("not open"), others.where("other_open")))
