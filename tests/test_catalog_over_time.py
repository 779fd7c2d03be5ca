"""Jobs that follow prices, paths and names through time, against plain versions; small inputs are made up for the tests."""

import datetime as dt
import json
import math
import os
import random
import re
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfline import jobs
from shelfline.operators import catalog as cat_ops
from shelfline.operators import listings, price_history, search, similar_names, taxonomy
from shelfline.sources import tables
from shelfline.sources.tables import LOADED_PRODUCTS, SEARCH_REPLIES, column_names
from tests.helpers import T0, T1, catalog_df, item, pages_df, tree_df

ROW = dict(site_type_id=5, created_at=T0, updated_at=T0, in_store=0, unique_attrs="{}")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def similar_by_all_pairs(catalog):
    words = lambda name: frozenset(re.findall(r"[^\W_]+", unicodedata.normalize("NFKC", name or "").casefold()))
    names = [(r, words(r.name), not (r.upc or "").strip()) for r in catalog.collect()]
    out = []
    for a, mine, open_ in names:
        for b, theirs, other in names:
            if a.site_type_id == 5 != b.site_type_id and (open_ or other) and mine and 5 * len(mine & theirs) >= 4 * len(mine | theirs):
                out.append((a.id, b.id, b.site_type_id, len(mine & theirs) / len(mine | theirs)))
    return sorted(out, key=str)


@pytest.mark.parametrize("common", [10_000, 3])
def test_similar_names_equal_all_pairs(spark, monkeypatch, common):
    monkeypatch.setattr(similar_names, "COMMON", common)
    draw = random.Random(4)
    vocabulary = ["red", "Red", "tin", "cup", "of", "the", "ＴＩＮ", "straße", "STRASSE", "été", "№5", "世界", "a", "b", "c", "d", "e", "f", "9", "x-ray"]
    names = [" ".join(draw.choices(vocabulary[:draw.choice([6, 20])], k=draw.randint(1, 14))) for _ in range(500)] + [None, "", " -- ", "the, THE (the)", "the"]
    rows_ = [dict(ROW, id=k, name=n, site_type_id=draw.choice([5, 5, 4, 1]), upc=draw.choice([None, " ", "1", "2"])) for k, n in enumerate(names)]
    catalog = catalog_df(spark, rows_)
    want = similar_by_all_pairs(catalog)
    assert len({round(r[3], 3) for r in want}) > 2 and rows(similar_names.similar_name_matches(catalog)) == want


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_similar_names_equal_all_pairs_on_the_feed(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    assert rows(jobs.similar_name_matches(spark, folder)) == similar_by_all_pairs(tables.product_catalog(spark, folder))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_menu_index_equals_following_each_item(spark, data_dir, name):
    items = jobs.item_rows(spark, os.path.join(data_dir, name)).where("item_id is not null and category_path is not null and sale_price > 0").collect()
    last = {}
    for r in sorted(items, key=lambda r: (r.fetched_at, r.category_id, r.page_no, r.position)):
        path = r.category_path[10:] if r.category_path[:10].lower() == "home page/" else r.category_path
        last.setdefault((path.split("/")[0], r.run_id), {})[r.item_id] = float(r.sale_price)
    want, seen, index = [], {}, {}
    for menu, run in sorted(last):
        ratios = [price / seen[menu, i] for i, price in last[menu, run].items() if (menu, i) in seen]
        change = math.exp(sum(map(math.log, ratios)) / len(ratios)) if ratios else 1.0
        index[menu] = index.get(menu, 100.0) * change
        seen.update({(menu, i): price for i, price in last[menu, run].items()})
        want.append((menu, run, len(last[menu, run]), len(ratios), change, index[menu]))
    got = sorted(map(tuple, jobs.menu_price_index(spark, os.path.join(data_dir, name)).collect()))
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert all(math.isclose(a, b, rel_tol=1e-9) for g, w in zip(got, want) for a, b in zip(g[4:], w[4:]))


def test_new_and_vanished_items_do_not_move_the_index(spark):
    pages = pages_df(spark, [(run, "a", 1, T1 + dt.timedelta(days=run), {"items": items, "totalPages": 1}) for run, items in enumerate(
        [[item(1, "x", price=10, categoryPath="home page/M/a")], [item(2, "y", price=90, categoryPath="M/b")], [item(1, "x", price=20, categoryPath="M"), item(3, "z", price=1, categoryPath="M")]])])
    got = price_history.menu_price_index(listings.item_rows(pages)).orderBy("run_id").collect()
    assert [(r.menu, r.items, r.matched, round(r.price_index, 9)) for r in got] == [("M", 1, 0, 100), ("M", 1, 0, 100), ("M", 2, 1, 200)]


def test_outdated_paths(spark):
    node = lambda i, path, *children: {"id": i, "name": path, "path": path, "children": list(children)}
    trees = tree_df(spark, [
        {"categories": [node("1", "A", node("1_1", "A/B"), node("1_2", "A/C")), node("3", "Old"), node("4", "Twice"), node("5", "Twice")]},
        {"categories": [node("1", "A", node("1_2", "A/B")), node("3", "Old"), node("6", None)]}, "<html>",
        {"categories": [node("1", "A", node("1_2", "A/Z"), node("1_2", "A/Y")), node("4", "Once")]}])
    paths = ["A", "home page/A/B", "A/C", "Old", "Twice", "never", "Home Page/Home Page/A", None, "A/Z", "a"]
    catalog = catalog_df(spark, [dict(ROW, id=k, category_path=p) for k, p in enumerate(paths)] + [dict(ROW, id=99, category_path="Old", site_type_id=4)])
    assert rows(taxonomy.outdated_category_paths(trees, catalog)) == sorted([
        (1, "moved", "1_2", "A/B", "A/Z"), (2, "moved", "1_2", "A/C", "A/Z"), (3, "dropped", "3", "Old", None), (4, "moved", "4", "Twice", "Once"),
        (5, "unknown", None, "never", None), (6, "unknown", None, "Home Page/A", None), (9, "unknown", None, "a", None)], key=str)


def test_loaded_products_enter_the_catalog_once(spark):
    names = column_names(LOADED_PRODUCTS)
    load = lambda **own: tuple({**dict.fromkeys(names), "index": 0, "category_id": "c", "site_type_id": 5, "created_at": "2024-02-01 10:00",
                                "updated_at": "2024-02-01 10:00", "unique_attrs": "{stock: Available}", "menu_name": "copied", **own}[n] for n in names)
    products = spark.createDataFrame([
        load(external_product_id=7, in_store="Available", name="first", category_path="Home Page/A/B", price=Decimal(1)), load(external_product_id=7, in_store="Available", name="first", category_path="Home Page/A/B", price=Decimal(1)),
        load(external_product_id=7, in_store="gone", name="later", created_at="2024-02-01 10:05", updated_at="2024-02-01 10:05"),
        load(external_product_id=3, in_store="Available", name="known", index=1), load(name="no id"), load(external_product_id=8, name="second", index=2)], LOADED_PRODUCTS)
    catalog = catalog_df(spark, [dict(ROW, id=20, sku="003", name="old", category_path="X"), dict(ROW, id=21, sku="8", site_type_id=4, name="other site")])
    once = cat_ops.load_into_catalog(products, catalog).checkpoint(eager=True)
    got = {r.id: r for r in once.collect()}
    assert {i: (r.sku, r.name, r.in_store, r.price, r.menu_name, r.unique_attrs) for i, r in got.items()} == {
        20: ("003", "known", 1, None, "X", "{}"), 21: ("8", "other site", 0, None, None, "{}"),
        22: ("7", "later", 0, None, "A", "{stock: Available}"), 23: ("8", "second", 0, None, None, "{stock: Available}")}
    assert rows(cat_ops.load_into_catalog(products, once)) == rows(once)


def test_hits_agree_with_the_listings(spark):
    pages = pages_df(spark, [(1, c, 1, T1, {"items": [item(i, "x") for i in ids], "totalPages": 1}) for c, ids in (("1_2", [5, 6]), ("1", [5]))])
    hit = lambda **first: json.dumps({"items": [first, {"itemId": 6, "categoryNode": "1_2"}]})
    replies = [("a", hit(itemId=5, categoryNode="1")), ("b", hit(itemId=6, categoryNode="1")), ("c", hit(itemId=5)), ("d", hit(itemId=77, categoryNode="1")), ("e", "<html>"), ("f", '{"items":[]}'), (" ", "{}")]
    found = search.search_hit_agreement(spark.createDataFrame([(1, u, T0, b) for u, b in replies], SEARCH_REPLIES), listings.item_rows(pages))
    assert rows(found) == [("a", 5, "1", ["1", "1_2"], True), ("b", 6, "1", ["1_2"], False), ("c", 5, None, ["1", "1_2"], None), ("d", 77, "1", [], None), ("e", None, None, [], None), ("f", None, None, [], None)]
