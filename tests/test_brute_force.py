"""Jobs whose rules DuckDB cannot state (NFKC keys, connected components),
checked against plain-Python computations over the same rows."""

import os
import unicodedata
from collections import Counter, defaultdict

from shelfline import jobs
from shelfline.sources import tables


def key(text):
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", text).split()).casefold()


def _folder(data_dir):
    odd = os.path.join(data_dir, "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_dir, "sf0.01")


def test_product_clusters_match_union_find(spark, data_dir):
    folder = _folder(data_dir)
    rows = tables.product_catalog(spark, folder).select("id", "upc", "name").collect()
    parent = {r["id"]: r["id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for r in rows:
        for k in ([("u", r["upc"].strip())] if r["upc"] and r["upc"].strip() else []) + \
                 ([("n", key(r["name"]))] if key(r["name"]) else []):
            if k in first:
                union(first[k], r["id"])
            else:
                first[k] = r["id"]
    members = defaultdict(list)
    for r in rows:
        members[find(r["id"])].append(r["id"])
    want = {i: (min(m), len(m)) for m in members.values() for i in m}
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in jobs.product_clusters(spark, folder).collect()}
    assert got == want


def test_brand_variants_match_python(spark, data_dir):
    folder = _folder(data_dir)
    brands = [r["brand"] for r in tables.product_catalog(spark, folder).select("brand").collect()] + \
             [r["brand"] for r in tables.loaded_products(spark, folder).select("brand").collect()]
    brands = [b for b in brands if b is not None]
    spell = defaultdict(set)
    count = Counter()
    for b in brands:
        spell[key(b)].add(b)
        count[key(b)] += 1
    want = {k: (sorted(v), len(v), count[k]) for k, v in spell.items() if len(v) >= 2}
    got = {r["brand_key"]: (list(r["variants"]), r["n_variants"], r["rows"])
           for r in jobs.brand_variants(spark, folder).collect()}
    assert got == want


def test_trending_brand_share_sums_to_one(spark, data_dir):
    folder = _folder(data_dir)
    rows = jobs.trending_brand_share(spark, folder).collect()
    per_day = defaultdict(float)
    for r in rows:
        per_day[r["day"]] += r["share"]
    assert rows and all(abs(v - 1.0) < 1e-9 for v in per_day.values())


def test_top_brands_per_menu_ranks(spark, data_dir):
    rows = jobs.top_brands_per_menu(spark, _folder(data_dir)).collect()
    by_menu = defaultdict(list)
    for r in rows:
        by_menu[r["menu"]].append((r["rank"], -r["items"], r["brand_key"]))
    for ranks in by_menu.values():
        ranks.sort()
        assert [x[0] for x in ranks] == list(range(1, len(ranks) + 1)) and len(ranks) <= 5
        assert [x[1:] for x in ranks] == sorted(x[1:] for x in ranks)


def test_approximate_answers_are_within_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    items = jobs.item_rows(spark, folder).where("item_id IS NOT NULL").collect()
    exact = defaultdict(set)
    for r in items:
        exact[r["category_id"]].add(r["item_id"])
    for r in jobs.approx_distinct_items(spark, folder).collect():
        n = len(exact[r["category_id"]])
        assert abs(r["approx_items"] - n) <= 0.05 * n
    quant = jobs.approx_price_quantiles(spark, folder).collect()
    assert quant and {r["quantile"] for r in quant} == {0.25, 0.5, 0.75, 0.9}


def test_price_quantiles_rank_within_tolerance(spark, data_dir):
    import math

    folder = os.path.join(data_dir, "sf0.01")
    latest = {}
    for r in jobs.item_rows(spark, folder).where("item_id IS NOT NULL AND sale_price IS NOT NULL").collect():
        k = (r["category_id"], r["item_id"])
        order = (r["fetched_at"], r["run_id"], r["category_id"], r["page_no"], r["position"])
        if k not in latest or order > latest[k][0]:
            latest[k] = (order, r["sale_price"])
    prices = defaultdict(list)
    for (cat, _), (_, p) in latest.items():
        prices[cat].append(p)
    for r in jobs.approx_price_quantiles(spark, folder).collect():
        values = sorted(prices[r["category_id"]])
        n = len(values)
        target = math.ceil(r["quantile"] * n)
        tol = max(1, 0.01 * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["price"]]
        assert any(abs(rank - target) <= tol for rank in ranks), (r, values)
