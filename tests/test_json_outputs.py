"""Jobs whose outputs carry JSON text, checked against a plain-Python reading
of the raw replies; JSON columns are compared as parsed values."""

import datetime as dt
import json
import os
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from shelfline import jobs

STOCK = {"Available", "available", "Limited Supply", "Limited supply", "Last Few Items"}
REFRESH_BAG = ["stock", "parentItemId", "productTrackingUrl", "clearance", "freeShippingOver35Dollars", "rhid",
               "attributes", "shortDescription", "longDescription", "preOrder", "addToCartUrl",
               "affiliateAddToCartUrl"]
INITIAL_REQ = ["stock", "name", "parentItemId", "productTrackingUrl", "rhid", "bundle", "clearance",
               "freeShippingOver35Dollars"]
INITIAL_BAG = ["parentItemId", "productTrackingUrl", "rhid", "bundle", "clearance", "stock",
               "freeShippingOver35Dollars", "attributes", "shortDescription", "longDescription", "preOrder",
               "addToCartUrl", "affiliateAddToCartUrl"]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} not present")
    return path


def _load(path):
    return pq.read_table(path).to_pylist()


def _parse(body):
    try:
        return json.loads(body, parse_float=Decimal)
    except (TypeError, ValueError):
        return None


def _cents(v):
    if v is None or isinstance(v, bool) or not isinstance(v, (int, Decimal)):
        return None
    return Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _text(v):
    return v if isinstance(v, str) else None


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def intact_items(folder):
    """(run_id, category_id, page_no, position, fetched_at, item) of intact listings, replays once."""
    pages = {}
    for r in _load(os.path.join(folder, "item_pages.parquet")):
        pages[(r["run_id"], r["category_id"], r["page_no"])] = r
    listings = {}
    for (run, cat, page), r in pages.items():
        listings.setdefault((run, cat), {})[page] = r
    out = []
    for (run, cat), by_page in listings.items():
        p1 = _parse(by_page[1]["body"]) if 1 in by_page else None
        tp = p1.get("totalPages") if isinstance(p1, dict) else None
        t = max(1, int(tp)) if isinstance(tp, (int, Decimal)) and not isinstance(tp, bool) else 1
        docs = []
        for n in range(1, t + 1):
            doc = _parse(by_page[n]["body"]) if n in by_page else None
            if not isinstance(doc, dict) or not isinstance(doc.get("items"), list):
                docs = None
                break
            docs.append((n, by_page[n]["fetched_at"], doc["items"]))
        for n, fetched, items in docs or []:
            for i, it in enumerate(items):
                out.append((run, cat, n, i + 1, fetched, it))
    return out


def _bag(item, keys):
    return {k.replace("'", ""): _strip(item[k]) for k in keys if k in item}


def _strip(v):
    if isinstance(v, str):
        return v.replace("'", "")
    if isinstance(v, dict):
        return {k.replace("'", ""): _strip(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_strip(x) for x in v]
    return v


def _json_eq(text):
    return json.loads(text, parse_float=Decimal) if text is not None else None


def _minute(ts):
    return ts.strftime("%Y-%m-%d %H:%M")


def test_stage_items_match_python(spark, folder):
    want = {}
    for run, cat, page, pos, fetched, it in intact_items(folder):
        if not isinstance(it, dict) or "stock" not in it or "name" not in it:
            continue
        want[(run, cat, page, pos)] = (
            _text(it.get("stock")), _text(it.get("name")), _text(it.get("categoryPath")), _text(it.get("productUrl")),
            5, _minute(fetched), _minute(fetched), _text(it.get("upc")), _bag(it, REFRESH_BAG),
            _text(it.get("thumbnailImage")), _text(it.get("largeImage")), _text(it.get("brandName")),
            _int(it.get("itemId")), _cents(it.get("salePrice")), _text(it.get("gender")),
            1 if it.get("stock") in STOCK else 0)
    got = {}
    for r in jobs.stage_items(spark, folder).collect():
        got[(r["run_id"], r["category_id"], r["page_no"], r["position"])] = (
            r["in_store"], r["name"], r["category_path"], r["url"], r["site_type_id"], r["created_at"],
            r["updated_at"], r["upc"], _json_eq(r["unique_attrs"]), r["orig_thumbnail_url"],
            r["orig_image_misc_url"], r["brand"], r["external_product_id"], r["price"], r["gender"],
            r["in_store_boolean"])
    assert got == want


def test_initial_load_matches_python(spark, folder):
    want = {}
    counters = {}
    for run, cat, page, pos, fetched, it in sorted(intact_items(folder), key=lambda x: (x[0], x[1], x[2], x[3])):
        if not isinstance(it, dict) or any(k not in it for k in INITIAL_REQ):
            continue
        idx = counters.get((run, cat), 0)
        counters[(run, cat)] = idx + 1
        path = _text(it.get("categoryPath"))
        parts = path.split("/") if path is not None else []
        levels = [parts[i] if i < len(parts) else None for i in range(3)]
        want[(run, cat, idx)] = (_text(it.get("stock")), _text(it.get("name")), path, *levels,
                                 _bag(it, INITIAL_BAG), _int(it.get("itemId")), _cents(it.get("salePrice")))
    got = {}
    for r in jobs.initial_load(spark, folder).collect():
        got[(r["run_id"], r["category_id"], r["index"])] = (
            r["in_store"], r["name"], r["category_path"], r["menu_name"], r["category_name"], r["subcategory_name"],
            _json_eq(r["unique_attrs"]), r["external_product_id"], r["price"])
    assert got == want


def test_trending_snapshot_matches_python(spark, folder):
    snaps = {}
    for r in _load(os.path.join(folder, "trend_replies.parquet")):
        snaps[r["snapshot_id"]] = r
    want = {}
    for sid, r in snaps.items():
        doc = _parse(r["body"])
        if not isinstance(doc, dict) or not isinstance(doc.get("items"), list) or not doc["items"]:
            continue
        n = len(doc["items"])
        for i, it in enumerate(doc["items"]):
            if not isinstance(it, dict) or any(k not in it for k in ["itemId", "parentItemId", "name", "categoryPath"]):
                continue
            want[(sid, i + 1)] = (_text(it.get("name")), n, _minute(r["fetched_at"]), _int(it.get("itemId")),
                                  _cents(it.get("salePrice")), _cents(it.get("msrp")), _text(it.get("stock")),
                                  it.get("attributes"), it.get("imageEntities"),
                                  it.get("bundle") if isinstance(it.get("bundle"), bool) else None)
    got = {}
    for r in jobs.trending_snapshot(spark, folder).collect():
        got[(r["snapshot_id"], r["rank"])] = (
            r["name"], r["totalProducts"], r["timeStamp"], r["itemId"], r["salePrice"], r["msrp"], r["stock"],
            _json_eq(r["attributes"]), _json_eq(r["imageEntities"]), r["bundle"])
    assert got == want


def test_inserted_rows_come_from_first_sightings(spark, folder):
    catalog = _load(os.path.join(folder, "product_catalog.parquet"))
    known = {int(r["sku"]) for r in catalog if r["site_type_id"] == 5 and r["sku"] and r["sku"].isdigit()}
    first = {}
    for run, cat, page, pos, fetched, it in intact_items(folder):
        if not isinstance(it, dict) or "stock" not in it or "name" not in it:
            continue
        item_id = _int(it.get("itemId"))
        if item_id is None or item_id in known:
            continue
        order = (run, fetched, cat, page, pos)
        if item_id not in first or order < first[item_id][0]:
            first[item_id] = (order, it)
    top = max(r["id"] for r in catalog)
    ordered = sorted(first.items(), key=lambda kv: (kv[1][0], kv[0]))
    want = {top + 1 + i: (str(item_id), _text(it.get("name")), _bag(it, REFRESH_BAG),
                          dt.datetime.strptime(_minute(order[1]), "%Y-%m-%d %H:%M"))
            for i, (item_id, (order, it)) in enumerate(ordered)}
    got = {r["id"]: (r["sku"], r["name"], _json_eq(r["unique_attrs"]), r["created_at"])
           for r in jobs.insert_new_items(spark, folder).collect()}
    assert got == want
