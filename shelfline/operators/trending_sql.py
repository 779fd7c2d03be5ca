"""Reference SQL (DuckDB dialect) for trending reports."""

TRENDING_CTES = """
WITH snaps AS (
  SELECT snapshot_id, any_value(fetched_at) AS fetched_at, any_value(body) AS body
  FROM trend_replies GROUP BY snapshot_id
), items AS (
  SELECT s.snapshot_id, s.fetched_at, CAST(u.i + 1 AS INTEGER) AS rank,
         json_extract(s.body, '$.items[' || u.i || ']') AS item
  FROM snaps s, unnest(range(CAST(json_array_length(s.body, '$.items') AS BIGINT))) AS u(i)
  WHERE json_valid(s.body) AND json_type(s.body, '$.items') = 'ARRAY'
), tr AS (
  SELECT snapshot_id, fetched_at, rank,
         TRY_CAST(json_extract_string(item, '$.itemId') AS BIGINT) AS item_id,
         TRY_CAST(json_extract_string(item, '$.salePrice') AS DECIMAL(12, 2)) AS sale_price,
         json_extract_string(item, '$.brandName') AS brand
  FROM items
  WHERE json_extract(item, '$.itemId') IS NOT NULL AND json_extract(item, '$.parentItemId') IS NOT NULL
    AND json_extract(item, '$.name') IS NOT NULL AND json_extract(item, '$.categoryPath') IS NOT NULL
), seq AS (
  SELECT snapshot_id, fetched_at, row_number() OVER (ORDER BY fetched_at, snapshot_id) AS n
  FROM (SELECT DISTINCT snapshot_id, fetched_at FROM tr)
), pres AS (
  SELECT t.snapshot_id, t.item_id, min(t.rank) AS rank, any_value(q.n) AS n, any_value(q.fetched_at) AS fetched_at
  FROM tr t JOIN seq q USING (snapshot_id) WHERE t.item_id IS NOT NULL GROUP BY t.snapshot_id, t.item_id
)
"""

TRENDING_RANK_CHANGES_SQL = TRENDING_CTES + """
SELECT a.snapshot_id, a.item_id, a.rank, b.rank AS prev_rank, CAST(b.rank - a.rank AS INTEGER) AS rank_change
FROM pres a LEFT JOIN pres b ON b.item_id = a.item_id AND b.n = a.n - 1
"""

TRENDING_STREAKS_SQL = TRENDING_CTES + """
, isl AS (SELECT *, n - row_number() OVER (PARTITION BY item_id ORDER BY n) AS g FROM pres),
streak AS (SELECT item_id, max(c) AS longest FROM (SELECT item_id, g, count(*) AS c FROM isl GROUP BY item_id, g) GROUP BY item_id)
SELECT p.item_id, CAST(count(*) AS BIGINT) AS appearances, CAST(any_value(s.longest) AS INTEGER) AS longest_streak,
       CAST(min(p.rank) AS INTEGER) AS best_rank, min(p.fetched_at) AS first_seen, max(p.fetched_at) AS last_seen
FROM pres p JOIN streak s USING (item_id) GROUP BY p.item_id
"""

TRENDING_CATALOG_GAPS_SQL = TRENDING_CTES + """
SELECT item_id, CAST(count(*) AS BIGINT) AS appearances, min(fetched_at) AS first_seen
FROM pres
WHERE item_id NOT IN (SELECT TRY_CAST(sku AS BIGINT) FROM product_catalog
                      WHERE site_type_id = 5 AND regexp_full_match(sku, '[0-9]+'))
GROUP BY item_id
"""

TRENDING_PRICE_GAP_SQL = TRENDING_CTES + """
, latest AS (
  SELECT item_id, arg_max(sale_price, (fetched_at, snapshot_id, -rank)) AS tp
  FROM tr WHERE item_id IS NOT NULL AND sale_price IS NOT NULL GROUP BY item_id
)
SELECT l.item_id, c.id AS catalog_id, l.tp AS trending_price, c.price AS catalog_price,
       CAST(l.tp - c.price AS DECIMAL(13, 2)) AS gap,
       CASE WHEN c.price <> 0 THEN CAST(l.tp - c.price AS DOUBLE) / CAST(c.price AS DOUBLE) * 100 END AS gap_pct
FROM latest l JOIN product_catalog c
  ON c.site_type_id = 5 AND c.price IS NOT NULL AND regexp_full_match(c.sku, '[0-9]+')
 AND TRY_CAST(c.sku AS BIGINT) = l.item_id
"""
