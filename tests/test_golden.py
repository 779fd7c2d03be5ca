"""Hand-worked cases for the edge rules of each operator."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from shelfline.functions import scalars
from shelfline.operators import listings, staging, taxonomy, trending
from shelfline.operators.search import resume_categories
from tests.helpers import T0, T1, catalog_df, item, pages_df, tree_df, trend_df

TREE = {"categories": [
    {"id": "9", "name": "a", "path": "a", "children": [
        {"id": "9_2", "name": "b", "path": "a/b", "children": [{"id": "9_2_1", "name": "c", "path": "a/b/c"}]},
        {"id": "9_1", "name": "d", "path": "a/d"}]},
    {"id": "1", "name": "e", "path": "e", "children": []},
]}


def ids(df, order="index"):
    return [r["category_id"] for r in df.orderBy(order).collect()]


def test_tree_preorder_and_leaves(spark):
    trees = tree_df(spark, [TREE, "<html>error</html>"])
    tax = taxonomy.load_taxonomy(trees)
    assert [(r["index"], r["category_id"]) for r in tax.orderBy("index").collect()] == \
        list(enumerate(["9", "9_2", "9_2_1", "9_1", "1"]))
    assert ids(taxonomy.leaf_categories(trees)) == ["9_2_1", "9_1"]
    assert ids(taxonomy.order_categories(tax), "position") == ["9", "1", "9_2", "9_1", "9_2_1"]


def test_closure_counts_depth_plus_one(spark):
    anc = taxonomy.category_ancestors(tree_df(spark, [TREE]))
    assert anc.count() == 1 + 2 + 3 + 2 + 1
    assert {(r["ancestor_id"], r["distance"]) for r in anc.where("node_index = 2").collect()} == \
        {("9_2_1", 0), ("9_2", 1), ("9", 2)}


def test_taxonomy_violations_flags_empty_children(spark):
    v = taxonomy.taxonomy_violations(tree_df(spark, [TREE]))
    assert {(r["category_id"], r["violation"]) for r in v.collect()} == {("1", "empty_children")}


def _resume(spark, anchor_category):
    tax = taxonomy.load_taxonomy(tree_df(spark, [TREE]))
    cat = catalog_df(spark, [{"id": 1, "in_store": 1, "site_type_id": 5, "sku": "5", "upc": "111",
                              "created_at": T0}])
    body = {"items": [{"categoryNode": anchor_category}]} if anchor_category else {"items": []}
    searches = spark.createDataFrame([(1, " 111 ", T1, json.dumps(body))],
                                     "run_id bigint, upc string, fetched_at timestamp_ntz, body string")
    return tax, cat, searches


def test_resume_from_anchor(spark):
    tax, cat, s = _resume(spark, "9_2_1")
    assert ids(resume_categories(tax, cat, s)) == ["9_2_1", "9_1", "1"]
    assert ids(resume_categories(tax, cat, s, inclusive=False)) == ["9_1", "1"]
    tax, cat, s = _resume(spark, "1")
    assert len(ids(resume_categories(tax, cat, s))) == 5
    tax, cat, s = _resume(spark, None)
    assert len(ids(resume_categories(tax, cat, s))) == 5


def test_paths(spark):
    df = spark.createDataFrame([(p,) for p in ["A/B/C/D", "A/B", "Home Page/A/Home Page/B", "home page/A",
                                               "Home Page", "A/Home Page/B", None]], "p string")
    null_levels = scalars.path_levels_null("p")
    blank = scalars.path_levels_blank(scalars.strip_home_prefix("p"))
    got = [(tuple(r[:3]), tuple(r[3:])) for r in df.select(*null_levels, *blank).collect()]
    assert got == [
        (("A", "B", "C"), ("A", "B", "C")),
        (("A", "B", None), ("A", "B", "")),
        (("Home Page", "A", "Home Page"), ("A", "B", "")),
        (("home page", "A", None), ("home page", "A", "")),
        (("Home Page", None, None), ("Home Page", "", "")),
        (("A", "Home Page", "B"), ("A", "Home Page", "B")),
        ((None, None, None), (None, None, None)),
    ]


def test_stock_flag_and_cursor(spark):
    df = spark.createDataFrame([("Limited supply",), ("limited supply",), ("AVAILABLE",), (None,)], "s string")
    assert [r[0] for r in df.select(scalars.in_stock_flag("s")).collect()] == [1, 0, 0, 0]
    c = spark.createDataFrame([("/p?maxId=77&x=1&apiKey=K",), ("/p?a=1",), ("/p?apiKey=K&maxId=5",)], "n string")
    rows = c.select(scalars.page_cursor("n"), scalars.drop_api_key("n")).collect()
    assert [tuple(r) for r in rows] == [("77&x=1", "/p?maxId=77&x=1"), (None, "/p?a=1"), ("5", "/p?maxId=5")]


def test_attribute_bag_keeps_nulls_drops_bundle_and_apostrophes(spark):
    body = {"items": [{"stock": "Available", "rhid": None, "bundle": True, "shortDescription": "Kid's", "name": "x"}],
            "totalPages": 1}
    staged = staging.stage_items(pages_df(spark, [(1, "c", 1, T1, body)])).collect()
    assert json.loads(staged[0]["unique_attrs"]) == {"stock": "Available", "rhid": None, "shortDescription": "Kids"}


def test_rejects_and_corrupt_listings(spark):
    ok = {"items": [item(1, "a"), {"name": "no stock"}, {"name": "null stock", "stock": None}], "totalPages": 1}
    two = {"items": [item(2, "b")], "totalPages": 2}
    pages = pages_df(spark, [
        (1, "good", 1, T1, ok),
        (1, "bad", 1, T1, two), (1, "bad", 2, T1, "<h1>error</h1>"),
        (1, "empty", 1, T1, {"items": [], "totalPages": 1}),
        (1, "good", 1, T1, ok),  # replayed copy
    ])
    staged = staging.stage_items(pages)
    assert sorted((r["name"], r["in_store_boolean"]) for r in staged.collect()) == [("a", 1), ("null stock", 0)]
    rej = staging.refresh_rejects(pages).collect()
    assert [(r["position"], r["missing_keys"]) for r in rej] == [(2, ["stock"])]
    bad = listings.corrupt_categories(pages).collect()
    assert [(r["category_id"], r["reason"], r["pages_present"], r["total_pages"]) for r in bad] == \
        [("bad", "not_json", 2, 2)]
    counts = {r["category_id"]: (r["pages"], r["items"]) for r in listings.pull_counts(pages).collect()}
    assert counts == {"good": (1, 3), "empty": (1, 0)}


def test_trending_ranks_before_rejection(spark):
    body = {"time": 1, "items": [
        {"itemId": 1, "parentItemId": 1, "name": "a", "categoryPath": "x", "thumbnailImage": "t"},
        {"itemId": 2, "parentItemId": 2, "name": "b", "categoryPath": "x"},
        {"itemId": 3, "name": "c", "categoryPath": "x"},
    ]}
    rows = trending.trending_rows(trend_df(spark, [(7, T1, body), (7, T1, body)])).orderBy("rank").collect()
    assert [(r["rank"], r["totalProducts"], r["thumbnailImage"]) for r in rows] == [(1, 3, "t"), (2, 3, None)]
    assert rows[0]["timeStamp"] == "2024-01-15 10:00"


CATALOG_ROWS = [
    dict(id=1, site_type_id=5, sku="101", name="Tent", upc="001", price=Decimal(50), updated_at=T0),
    dict(id=2, site_type_id=5, sku="102", name="Stove", upc="002", price=Decimal(20), updated_at=T1),
    dict(id=3, site_type_id=5, sku="103", name="Lamp", upc="003", price=Decimal(10), updated_at=T0),
    dict(id=4, site_type_id=5, sku="104", name="Rope", upc=None, price=Decimal(5), updated_at=T0),
    dict(id=5, site_type_id=5, sku="105", name="Mat", upc="005", price=Decimal(8), updated_at=T0),
    dict(id=9, site_type_id=4, sku="A-1", name="Tent", upc="001", price=Decimal(55), updated_at=T0),
]
STAGED = [(101, "Tent", "001", 45), (102, "Stove", "002", 18), (103, "Lamp XL", "003", 12), (104, "Rope", None, None),
          (200, "Axe", "020", 30), (200, "Axe", "020", 31), (201, "Saw", "021", 15), (None, "Mystery", None, 1)]


def _golden_merge(spark):
    cat = catalog_df(spark, [{**r, "in_store": 1, "created_at": T0} for r in CATALOG_ROWS])
    # one page holding the staged items in arrival order
    body = {"items": [{k: v for k, v in item(i, n, u, p).items() if v is not None or k == "itemId"}
                      for i, n, u, p in STAGED], "totalPages": 1}
    for d, (i, _, _, _) in zip(body["items"], STAGED):
        if i is None:
            d.pop("itemId")
    staged = staging.staged_rows(pages_df(spark, [(1, "c", 1, T1, body)]))
    return cat, staged


def _prices(df):
    return {r["id"]: (None if r["price"] is None else int(r["price"])) for r in df.collect()}


def test_clusters_follow_long_chains(spark):
    from shelfline.operators.catalog import cross_site_price_spread, product_clusters

    # a chain 1-2-3-4-5 linked alternately by UPC and by name (spelled with different case and spacing)
    rows = [
        dict(id=5, site_type_id=1, name="Lamp  Five", upc="0004", price=Decimal(9)),
        dict(id=4, site_type_id=2, name="x4", upc="0004", price=Decimal(7)),
        dict(id=3, site_type_id=3, name="X4", upc="0003", price=Decimal(7)),
        dict(id=2, site_type_id=4, name="x2", upc=" 0003 ", price=None),
        dict(id=1, site_type_id=5, name="X2 ", upc=None, price=Decimal(12)),
        dict(id=9, site_type_id=5, name="alone", upc="", price=Decimal(1)),
    ]
    cat = catalog_df(spark, [{**r, "in_store": 1, "created_at": T0} for r in rows])
    clusters = product_clusters(cat)
    assert {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in clusters.collect()} == \
        {1: (1, 5), 2: (1, 5), 3: (1, 5), 4: (1, 5), 5: (1, 5), 9: (9, 1)}
    spread = cross_site_price_spread(cat, clusters).collect()
    assert [(r["cluster_id"], r["sites"], int(r["min_price"]), int(r["max_price"]), int(r["spread"]),
             r["cheapest_site"]) for r in spread] == [(1, 4, 7, 12, 5, 2)]


def test_orderings_ignore_the_session_time_zone(spark):
    from shelfline.functions.scalars import wall_micros

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:30 does not exist in New York on 2024-03-10; wall-clock arithmetic must not care
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 3, 45))],
                                   "a timestamp_ntz, b timestamp_ntz")
        r = df.select(((wall_micros("b") - wall_micros("a")) / 60_000_000).alias("m")).first()
        assert r["m"] == 75
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
