"""Hand-worked cases for what counts as a JSON reply, and for trimmed, numeric and median values."""

from decimal import Decimal

from shelfline.operators import catalog, listings, search
from tests.helpers import T0, catalog_df, item, pages_df

# Made-up replies: none is one whole JSON value with unambiguous keys.
BROKEN = ['503 Service Unavailable', '{"items":[],"totalPages":1} <html>', '{"items":[],"items":[]}', '', '{"items":[]},{}',
          '{"items":[],"totalPages":1}] <html>', '{"items":[],"totalPages":1},"end"]']


def test_broken_replies_drop_their_listing(spark):
    pages = pages_df(spark, [(1, str(k), 1, T0, body) for k, body in enumerate(BROKEN)] +
                     [(1, "ok", 1, T0, ' {"items":[],"totalPages":1}\n')])
    found = {r.category_id: r.reason for r in listings.corrupt_categories(pages).collect()}
    assert found == {str(k): "not_json" for k in range(len(BROKEN))}


def test_only_objects_are_items(spark):
    pages = pages_df(spark, [(1, "a", 1, T0, {"items": [None, item(7, "x"), 3, item(8, "y")], "totalPages": 1})])
    assert [(r.position, r.item_id) for r in listings.item_rows(pages).orderBy("position").collect()] == [(2, 7), (4, 8)]
    assert listings.pull_counts(pages).first()["items"] == 2


def test_search_upcs_lose_all_edge_white_space(spark):
    rows = [(1, "\t012 \n", T0, '{"items":[{"categoryNode":"9_1"}]}'), (2, "012", T0, '{"items":[]} trailing')]
    replies = spark.createDataFrame(rows, "run_id bigint, upc string, fetched_at timestamp_ntz, body string")
    assert [(r.upc, r.category_id) for r in search.upc_categories(replies).collect()] == [("012", "9_1")]


def test_catalog_skus_of_any_length(spark):
    skus = ["12345678901234567890", "0012345678901234567890", "7\n", "0", "00", None, "8"]
    rows = [{"id": k, "site_type_id": 5, "sku": sku, "updated_at": T0} for k, sku in enumerate(skus)]
    rows.append({"id": 9, "site_type_id": 4, "sku": "8", "updated_at": T0})
    found = {(r.id, r.violation) for r in catalog.catalog_violations(catalog_df(spark, rows)).collect()}
    assert found == {(0, "duplicate_sku"), (1, "duplicate_sku"), (2, "bad_sku"), (3, "duplicate_sku"), (4, "duplicate_sku"), (5, "null_sku")}


def test_rhid_in_plain_digits(spark):
    texts = ['{"rhid":12.5}', '{"rhid":1e10}', '{"rhid":40}', '{"rhid":"a"}', '{"rhid":null}']
    rows = catalog_df(spark, [{"id": k, "unique_attrs": text} for k, text in enumerate(texts)])
    assert [r.rhid for r in catalog.catalog_attrs(rows).orderBy("id").collect()] == ["12.5", "10000000000", "40", "a", None]
