"""Trees and listings of any size; SKUs end where their digits do."""

import json

from shelfline.functions.scalars import sku_number
from shelfline.operators import taxonomy
from shelfline.sources.paged_api import fetch_category_pages


def test_a_deep_tree_is_flattened_whatever_the_session_allows(spark):
    node = {"id": "150", "name": "n", "path": "p"}
    for k in range(149, 0, -1):
        node = {"id": str(k), "name": "n", "path": "p", "children": [node]}
    spark.conf.set("spark.sql.cteRecursionLevelLimit", "100")
    replies = spark.createDataFrame([(1, json.dumps({"categories": [node]}))], "run_id bigint, body string") \
        .selectExpr("run_id", "timestamp_ntz'2024-01-01' as fetched_at", "body")
    assert taxonomy.tree_nodes(taxonomy.valid_trees(replies)).count() == 150


def test_a_long_listing_arrives_whole_and_a_repeated_cursor_ends_it(spark):
    def fetch(category, page, cursor):
        following = min(page, 5) if category == "loop" else page
        more = {} if page == 10_050 else {"nextPage": f"/items?maxId={following}&x=1&apiKey=none"}
        assert page == 1 or cursor.endswith("&x=1")
        return json.dumps({"items": [], **more})

    pages = fetch_category_pages(spark.createDataFrame([("long",), ("loop",)], "category_id string"), fetch, 1)
    assert {r.category_id: r["count"] for r in pages.groupBy("category_id").count().collect()} == {"long": 10_050, "loop": 6}


def test_a_line_break_is_no_part_of_a_sku(spark):
    rows = spark.createDataFrame([("007",), ("7\n",), ("7a",)], "sku string")
    assert [r.n for r in rows.select(sku_number("sku").alias("n")).collect()] == [7, None, None]
