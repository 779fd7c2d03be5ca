"""Each job with reference SQL must return the same rows as DuckDB running that SQL."""

import decimal
import os

import duckdb
import pytest

from shelfline import jobs
from shelfline.reference_sql import all_sql

TABLES = ["tree_replies", "item_pages", "search_replies", "trend_replies", "product_catalog", "loaded_products"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _folders(data_dir):
    found = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        found.append(odd)
    return found


@pytest.mark.parametrize("name", sorted(all_sql()))
def test_job_matches_reference_sql(spark, data_dir, name):
    for folder in _folders(data_dir):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        expected = _rows(con.execute(all_sql()[name]).fetchall())
        got = _rows(getattr(jobs, name)(spark, folder).collect())
        assert got == expected, f"{name} differs on {folder}"
