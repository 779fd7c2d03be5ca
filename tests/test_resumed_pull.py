"""The daily pull over an API, tree and catalog made up for the test."""

import datetime as dt
import json

import pytest

from shelfline.plans import resume
from shelfline.sources.paged_api import follow_links, page_address, redact_api_key
from shelfline.sources.tables import SEARCH_REPLIES
from tests.helpers import T0, T1, catalog_df, item, pages_df, tree_df


def listing(category, *pages, total=None, linked=True):
    """Bodies by (category, page number)."""
    total = len(pages) if total is None else total
    return {(category, k): json.dumps({"items": items, "totalPages": total, **({"nextPage": f"/v1/items?maxId={k}&apiKey=K1&y={category}"} if linked and k < total else {})})
            for k, items in enumerate(pages, 1)}


REPLIES = {
    **listing("1", [item(1, "before")]), **listing("2", [item(20, "due", price=2.0)], [item(21, "new"), {"itemId": 22, "name": "no stock key"}]),
    **listing("3", [item(30, "unlinked")], [item(31, "unlinked")], linked=False), **listing("4", [item(40, "cut off")], total=2),
    ("5", 1): "<html>busy</html>", **listing("6", [item(20, "due, newer", price=3.0, categoryPath="Home Page/A/B")], [item(60, "last")]),
}


@pytest.fixture
def folder(spark, tmp_path):
    tree = tree_df(spark, [{"categories": [{"id": str(k), "name": f"n{k}", "path": f"p{k}"} for k in (1, 2, 3, 4, 5, 6, 2, 7)]}])
    pages = pages_df(spark, [(7, "1", 1, T0, {"items": [item(99, "stored earlier")]})])
    searches = spark.createDataFrame([(7, "555", T0, json.dumps({"items": [{"categoryNode": "2"}]}))], SEARCH_REPLIES)
    for name, table in (("tree_replies", tree), ("item_pages", pages), ("search_replies", searches)):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    return tmp_path


@pytest.fixture
def catalog(spark):
    row = dict(site_type_id=5, created_at=T0, updated_at=T0, unique_attrs="{}")
    return catalog_df(spark, [dict(row, id=3, sku="20", upc="555", in_store=1, name="old", category_path="Home Page/X/Y"), dict(row, id=9, sku="1", in_store=0, name="untouched")])


def test_only_due_categories_are_pulled_each_page_once(spark, folder, catalog):
    asked = folder / "asked"
    asked.mkdir()

    def fetch(category, page, link):
        with open(asked / f"{category}-{page}", "x"):
            pass
        assert (link is None) == (page == 1) and "apiKey" not in (link or "")
        return REPLIES.get((category, page), "<html>404</html>"), T1 + dt.timedelta(minutes=int(category))

    out = str(folder / "out")
    got = {r.sku: r for r in resume.run(spark, str(folder), catalog, out, fetch).collect()}
    assert sorted(p.name for p in asked.iterdir()) == ["2-1", "2-2", "3-1", "4-1", "4-2", "5-1", "6-1", "6-2", "7-1"]
    assert {s: (r.id, r.name) for s, r in got.items()} == {"1": (9, "untouched"), "20": (3, "due, newer"), "21": (10, "new"), "60": (11, "last")}
    assert (got["20"].menu_name, got["20"].category_name, got["20"].price) == ("X", "Y", 3)
    landed = spark.read.parquet(out + "/item_pages/run=8")
    assert landed.count() == len(list(asked.iterdir())) and landed.where("body like '%K1%'").isEmpty()
    assert [r.item_id for r in spark.read.parquet(out + "/rejects").collect()] == [22]
    again = resume.run(spark, str(folder), catalog, out, fetch, run_id=8)
    assert sorted(map(str, again.collect())) == sorted(map(str, got.values()))


def test_links_are_followed_to_the_announced_page():
    bodies = [json.dumps({"totalPages": total, "nextPage": "/same"}) for total in (3, 9, 9, 9)]
    assert [p for p, _, _ in follow_links(lambda c, page, link: bodies[page - 1], "c")] == [1, 2, 3]
    assert [p for p, _, _ in follow_links(lambda c, page, link: '{"nextPage":"/same"}', "c")] == [1, 2]
    assert [p for p, _, _ in follow_links(lambda c, page, link: "[]", "c")] == [1]


def test_addresses_carry_the_key_but_stored_replies_do_not():
    assert page_address("https://api.example", "1_2", None, "K") == "https://api.example/v1/paginated/items?category=1_2&apiKey=K"
    assert page_address("https://api.example", "1_2", "/v1/items?maxId=5", "K") == "https://api.example/v1/items?maxId=5&apiKey=K"
    assert redact_api_key('{"nextPage":"/i?apiKey=K1&maxId=5"}') == '{"nextPage":"/i?apiKey=REDACTED&maxId=5"}'
