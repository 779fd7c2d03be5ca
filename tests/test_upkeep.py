"""Catalog upkeep, families and schedules against plain versions; replies, bags and catalogs are made up for the tests."""

import datetime as dt
import json
import os

import pytest

from shelfline import jobs
from shelfline.operators import attr_bags, listings, upkeep
from shelfline.sources import tables
from tests.helpers import T0, T1, catalog_df, item, pages_df

ROW = dict(site_type_id=5, created_at=T0, updated_at=T0, in_store=1, unique_attrs="{}")


def listing(run, category, ids, pages=1, hours=0):
    body = lambda k: {"items": [item(i, "x") for i in (ids if k == 1 else [])], "totalPages": pages}
    return [(run, category, k, T1 + dt.timedelta(days=run, hours=hours, seconds=30 + k), body(k)) for k in range(1, pages + 1)]


@pytest.fixture
def pages(spark):
    rows = [listing(1, "a", [1, 2, 3]), listing(1, "b", [2, 4], hours=2), listing(2, "a", [1], 3), listing(3, "b", [], hours=5), listing(4, "a", [3], 2)[:1], listing(2, "c", [5])]
    return pages_df(spark, [r for group in rows for r in group])


def by_id(df):
    return {r.id: r for r in df.collect()}


def test_items_no_listing_shows_any_more_go_out_of_stock(spark, pages):
    """Run 4's listing of 'a' isn't intact, so run 2 is the newest there."""
    late = T1 + dt.timedelta(days=9)
    catalog = catalog_df(spark, [dict(ROW, id=1, sku="1"), dict(ROW, id=2, sku="02"), dict(ROW, id=3, sku="3"), dict(ROW, id=4, sku="4", updated_at=late), dict(ROW, id=5, sku="4", updated_at=None),
                                 dict(ROW, id=6, sku="2", site_type_id=4), dict(ROW, id=7, sku="77"), dict(ROW, id=8, sku="4", in_store=0), dict(ROW, id=9)])
    once = upkeep.retire_delisted(catalog, pages).checkpoint(eager=True)
    before, after = by_id(catalog), by_id(once)
    day = lambda n, hours=0: T1.replace(second=0) + dt.timedelta(days=n, hours=hours)
    assert {i: (r.in_store, r.updated_at) for i, r in after.items() if r != before[i]} == {2: (0, day(3, 5)), 3: (0, day(2))}
    assert by_id(upkeep.retire_delisted(once, pages)) == after


def test_paths_follow_the_categories_that_list_an_item(spark, pages):
    taxonomy = spark.createDataFrame([(0, "c", "n", "C/x"), (1, "a", "n", "A/b/c/d"), (2, "a", "n", "never"), (3, "b", "n", None), (4, None, "n", "none")], "index bigint, category_id string, name string, path string")
    extra = pages.unionByName(pages_df(spark, listing(6, "c", [1, 5])))
    catalog = catalog_df(spark, [dict(ROW, id=1, sku="1", category_path="A/b/c/d"), dict(ROW, id=2, sku="01", category_path="old", menu_name="old"), dict(ROW, id=3, sku="5"), dict(ROW, id=4, sku="2", category_path="old"), dict(ROW, id=5, sku="1", site_type_id=4)])
    once = upkeep.repair_category_paths(catalog, taxonomy, extra).checkpoint(eager=True)
    levels = {i: (r.category_path, r.menu_name, r.category_name, r.subcategory_name) for i, r in by_id(once).items()}
    assert levels == {1: ("A/b/c/d", "A", "b", "c"), 2: ("C/x", "C", "x", ""), 3: ("C/x", "C", "x", ""), 4: ("old", None, None, None), 5: (None, None, None, None)}
    assert by_id(upkeep.repair_category_paths(once, taxonomy, extra)) == by_id(once)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_changes_turn_one_version_into_the_other(spark, data_dir, name):
    old = tables.product_catalog(spark, os.path.join(data_dir, name))
    new = jobs.refresh_catalog(spark, os.path.join(data_dir, name))
    changes, was = upkeep.catalog_changes(old, new).collect(), by_id(old)
    now = {i: r.asDict() for i, r in was.items()}
    for c in changes:
        row = {k: v for k, v in c.asDict().items() if k not in ("op", "changed_columns")}
        assert (c.op == "insert") == (c.id not in was)
        assert c.changed_columns == [k for k, v in row.items() if v != (was[c.id][k] if c.id in was else None)]
        now[c.id] = row
    assert changes and now == {i: r.asDict() for i, r in by_id(new).items()} and upkeep.catalog_changes(new, new).isEmpty()


def test_families_follow_parents_both_ways(spark):
    parents = {1: 2, 2: 1, 3: 90, 4: 90, 5: 5, 6: None, 8: 7, 9: 8, 10: 9}
    items = [item(i, "x", price=i, stock="Available" if i % 2 else "gone", **({} if p is None else {"parentItemId": p})) for i, p in parents.items()]
    pages = pages_df(spark, [(1, "a", 1, T0, {"items": [item(6, "x", parentItemId=1)], "totalPages": 1}), (2, "a", 1, T1, {"items": items, "totalPages": 1})])
    found = sorted((r.family_id, r.items, r.in_stock, int(r.min_price), int(r.max_price)) for r in upkeep.variant_families(listings.item_rows(pages)).collect())
    assert found == [(1, 2, 1, 1, 2), (3, 2, 1, 3, 4), (5, 1, 1, 5, 5), (6, 1, 0, 6, 6), (7, 3, 1, 8, 10)]


def test_days_fill_up_in_tree_order(spark):
    sizes = {"a": 4, "b": 7, "c": 3, "d": 12, "f": 1}
    pages = pages_df(spark, [r for c, n in sizes.items() for r in listing(1, c, [1], n)] + listing(2, "b", [1], 9)[:3])
    tree = spark.createDataFrame([(k, c, "", "") for k, c in enumerate(["a", "b", "c", None, "d", "e", "b", "f"])], "index bigint, category_id string, name string, path string")
    plan = [tuple(r) for r in upkeep.pull_schedule(tree, 2, pages).orderBy("position").collect()]
    assert plan == [(1, 1, 2, "c", 3), (2, 2, 4, "d", 12), (3, 3, 5, "e", 1), (4, 3, 6, "b", 7), (5, 3, 7, "f", 1), (6, 4, 0, "a", 4)]


@pytest.mark.parametrize("text,bag", [
    ("{stock: Available, parentItemId: 12, clearance: False, rhid: None}", {"stock": "Available", "parentItemId": 12, "clearance": False, "rhid": None}),
    ('{bundle: True, shortDescription: "red, stock: blue", longDescription: a, b: c, stock: x}', {"bundle": True, "shortDescription": '"red', "stock": 'blue"', "longDescription": "a, b: c, stock: x"}),
    ("{attributes: {color: red, size: 3, 4, color: x}, stock: }", {"attributes": {"color": "red", "size": "3, 4, color: x"}, "stock": ""}),
    ("{attributes: {}, preOrder: \"\"}", {"attributes": {}, "preOrder": ""}), ("{attributes: {plain}}", {"attributes": "{plain}"})])
def test_old_bags_become_json(text, bag):
    assert json.loads(attr_bags.restored(text)) == bag


def test_other_texts_stay(spark):
    texts = ['{"stock": "x"}', "{}", "{color: red}", "{ stock: x}", "stock: x", "", "{", '{"a":1,"a":2}', "{stock: x}"]
    once = attr_bags.restore_attr_bags(catalog_df(spark, [dict(ROW, id=k, unique_attrs=t) for k, t in enumerate(texts)])).checkpoint(eager=True)
    assert [r.unique_attrs for r in once.orderBy("id").collect()] == [*texts[:-1], '{"stock": "x"}']
    assert by_id(attr_bags.restore_attr_bags(once)) == by_id(once)
