import datetime as dt
import json

from shelfline.sources.tables import CATALOG, ITEM_PAGES, TREE_REPLIES, TREND_REPLIES

T0 = dt.datetime(2024, 1, 1, 0, 0)
T1 = dt.datetime(2024, 1, 15, 10, 0)


def pages_df(spark, rows):
    """rows: (run_id, category_id, page_no, fetched_at, body); body dicts are serialized."""
    out = []
    for run_id, cat, page, fetched, body in rows:
        text = body if isinstance(body, str) else json.dumps(body)
        out.append((run_id, cat, page, fetched, fetched + dt.timedelta(minutes=1), text))
    return spark.createDataFrame(out, ITEM_PAGES)


def tree_df(spark, bodies):
    rows = [(i + 1, T0 + dt.timedelta(days=i), b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, TREE_REPLIES)


def trend_df(spark, rows):
    return spark.createDataFrame([(s, t, b if isinstance(b, str) else json.dumps(b)) for s, t, b in rows], TREND_REPLIES)


def catalog_df(spark, rows):
    """rows: dicts with any catalog columns; the rest NULL."""
    cols = [c.strip().split(" ")[0] for c in CATALOG.replace("decimal(12,2)", "decimal").split(",")]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], CATALOG)


def item(item_id, name, upc=None, price=None, stock="Available", **extra):
    d = {"itemId": item_id, "name": name, "stock": stock}
    if upc is not None:
        d["upc"] = upc
    if price is not None:
        d["salePrice"] = price
    d.update(extra)
    return d
