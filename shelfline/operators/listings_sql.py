"""Reference SQL (DuckDB dialect) stating what the listing and item jobs return.

The raw tables are views under their own names.  These statements are an
independent second implementation used by the tests; the jobs themselves
are Spark plans.
"""

# Shared steps: distinct pages, parsed page facts, listing status, items of
# intact listings, typed item rows.
ITEM_CTES = """
WITH pg AS (
  SELECT DISTINCT run_id, category_id, page_no, fetched_at, landed_at, body FROM item_pages
), pq AS (
  SELECT run_id, category_id, page_no, fetched_at, landed_at, body,
         json_valid(body) AS is_json,
         CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.items') = 'ARRAY', false) ELSE false END AS has_items,
         CASE WHEN json_valid(body) AND json_type(body, '$.totalPages') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(floor(CAST(json_extract(body, '$.totalPages') AS DOUBLE)) AS INTEGER) END AS tp
  FROM pg
), lst AS (
  SELECT l.run_id, l.category_id, greatest(1, coalesce(p1.tp, 1)) AS t, p1.tp AS total_pages
  FROM (SELECT DISTINCT run_id, category_id FROM pq) l
  LEFT JOIN pq p1 ON p1.run_id = l.run_id AND p1.category_id = l.category_id AND p1.page_no = 1
), st AS (
  SELECT lst.run_id, lst.category_id, lst.t, lst.total_pages,
         count(*) AS pages_present,
         sum(CASE WHEN pq.page_no BETWEEN 1 AND lst.t AND pq.is_json AND pq.has_items THEN 1 ELSE 0 END) AS good,
         sum(CASE WHEN pq.page_no BETWEEN 1 AND lst.t THEN 1 ELSE 0 END) AS counted,
         bool_or(pq.page_no BETWEEN 1 AND lst.t AND NOT pq.is_json) AS any_not_json,
         bool_or(pq.page_no BETWEEN 1 AND lst.t AND pq.is_json AND NOT pq.has_items) AS any_no_items
  FROM lst JOIN pq ON pq.run_id = lst.run_id AND pq.category_id = lst.category_id
  GROUP BY lst.run_id, lst.category_id, lst.t, lst.total_pages
), it AS (
  SELECT pq.run_id, pq.category_id, pq.page_no, pq.fetched_at, pq.landed_at, u.i + 1 AS position,
         json_extract(pq.body, '$.items[' || u.i || ']') AS item
  FROM pq JOIN st ON pq.run_id = st.run_id AND pq.category_id = st.category_id,
       unnest(range(CAST(json_array_length(pq.body, '$.items') AS BIGINT))) AS u(i)
  WHERE st.good = st.t AND pq.page_no BETWEEN 1 AND st.t
), ir AS (
  SELECT run_id, category_id, page_no, CAST(position AS INTEGER) AS position,
         TRY_CAST(json_extract_string(item, '$.itemId') AS BIGINT) AS item_id,
         TRY_CAST(json_extract_string(item, '$.parentItemId') AS BIGINT) AS parent_item_id,
         json_extract_string(item, '$.name') AS name,
         json_extract_string(item, '$.upc') AS upc,
         TRY_CAST(json_extract_string(item, '$.salePrice') AS DECIMAL(12, 2)) AS sale_price,
         json_extract_string(item, '$.stock') AS stock,
         json_extract_string(item, '$.categoryPath') AS category_path,
         json_extract_string(item, '$.brandName') AS brand_name,
         CASE WHEN json_extract_string(item, '$.stock') IN
              ('Available', 'available', 'Limited Supply', 'Limited supply', 'Last Few Items') THEN 1 ELSE 0 END AS flag,
         fetched_at, landed_at, item
  FROM it
)
"""

ITEM_ROWS_SQL = ITEM_CTES + """
SELECT run_id, category_id, page_no, position, item_id, parent_item_id, name, upc, sale_price, stock,
       category_path, fetched_at
FROM ir
"""

CORRUPT_CATEGORIES_SQL = ITEM_CTES + """
SELECT run_id, category_id,
       CASE WHEN any_not_json THEN 'not_json' WHEN any_no_items THEN 'no_items' ELSE 'missing_page' END AS reason,
       CAST(pages_present AS INTEGER) AS pages_present, total_pages
FROM st WHERE good <> t
"""

PULL_COUNTS_SQL = ITEM_CTES + """
SELECT st.run_id, st.category_id, CAST(st.t AS INTEGER) AS pages,
       CAST(count(ir.run_id) AS BIGINT) AS items, CAST(coalesce(sum(ir.flag), 0) AS BIGINT) AS in_stock,
       CAST(count(DISTINCT ir.item_id) AS BIGINT) AS distinct_items
FROM st LEFT JOIN ir ON ir.run_id = st.run_id AND ir.category_id = st.category_id
WHERE st.good = st.t
GROUP BY st.run_id, st.category_id, st.t
"""

MISSING_PAGES_SQL = ITEM_CTES + """
SELECT p.run_id, p.category_id, CAST(u.n AS INTEGER) AS page_no
FROM pq p, unnest(range(2, p.tp + 1)) AS u(n)
WHERE p.page_no = 1 AND p.tp >= 2
  AND NOT EXISTS (SELECT 1 FROM pq q WHERE q.run_id = p.run_id AND q.category_id = p.category_id AND q.page_no = u.n)
"""

LATE_REPLIES_SQL = """
SELECT DISTINCT run_id, category_id, page_no, fetched_at, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(fetched_at)) / 60000000.0) AS BIGINT) AS delay_minutes
FROM item_pages
WHERE landed_at > fetched_at + INTERVAL 60 MINUTE
"""

DEDUP_REPLAYS_SQL = """
SELECT run_id, category_id, page_no, any_value(fetched_at) AS fetched_at, any_value(landed_at) AS landed_at,
       CAST(count(*) AS BIGINT) AS copies
FROM item_pages GROUP BY run_id, category_id, page_no
"""

MULTI_CATEGORY_ITEMS_SQL = ITEM_CTES + """
SELECT run_id, item_id, list_sort(list(DISTINCT category_id)) AS categories,
       CAST(count(DISTINCT category_id) AS INTEGER) AS n_categories
FROM ir WHERE item_id IS NOT NULL
GROUP BY run_id, item_id HAVING count(DISTINCT category_id) >= 2
"""

UPC_CONFLICTS_SQL = ITEM_CTES + """
SELECT trim(upc) AS upc, list_sort(list(DISTINCT item_id)) AS item_ids, CAST(count(DISTINCT item_id) AS INTEGER) AS n_items
FROM ir WHERE item_id IS NOT NULL AND length(trim(upc)) > 0
GROUP BY trim(upc) HAVING count(DISTINCT item_id) >= 2
"""

FIRST_SEEN_ITEMS_SQL = ITEM_CTES + """
SELECT item_id,
       arg_min(run_id, (run_id, fetched_at, category_id, page_no, position)) AS first_run_id,
       arg_min(category_id, (run_id, fetched_at, category_id, page_no, position)) AS first_category_id,
       arg_min(fetched_at, (run_id, fetched_at, category_id, page_no, position)) AS first_fetched_at,
       CAST(count(DISTINCT run_id) AS INTEGER) AS runs_seen, CAST(count(*) AS BIGINT) AS sightings
FROM ir WHERE item_id IS NOT NULL GROUP BY item_id
"""

PRICE_CHANGES_SQL = ITEM_CTES + """
SELECT item_id, fetched_at, run_id, category_id, old_price, sale_price AS new_price,
       CASE WHEN old_price <> 0 THEN (CAST(sale_price AS DOUBLE) - CAST(old_price AS DOUBLE)) / CAST(old_price AS DOUBLE) * 100 END AS pct_change
FROM (
  SELECT *, lag(sale_price) OVER (PARTITION BY item_id ORDER BY fetched_at, run_id, category_id, page_no, position) AS old_price
  FROM ir WHERE item_id IS NOT NULL AND sale_price IS NOT NULL
) WHERE old_price IS NOT NULL AND old_price <> sale_price
"""

STOCK_TRANSITIONS_SQL = ITEM_CTES + """
SELECT item_id, fetched_at, run_id, category_id, CAST(from_flag AS INTEGER) AS from_flag, CAST(flag AS INTEGER) AS to_flag
FROM (
  SELECT *, lag(flag) OVER (PARTITION BY item_id ORDER BY fetched_at, run_id, category_id, page_no, position) AS from_flag
  FROM ir WHERE item_id IS NOT NULL
) WHERE from_flag IS NOT NULL AND from_flag <> flag
"""

MENU_STOCK_RATE_SQL = ITEM_CTES + """
SELECT run_id, menu, CAST(count(*) AS BIGINT) AS items, CAST(sum(flag) AS BIGINT) AS in_stock,
       sum(flag) / count(*) AS share
FROM (
  SELECT run_id, flag,
         split_part(CASE WHEN lower(substr(category_path, 1, 10)) = 'home page/' THEN substr(category_path, 11)
                         ELSE category_path END, '/', 1) AS menu
  FROM ir WHERE category_path IS NOT NULL
) GROUP BY run_id, menu
"""

PRICE_STATS_BY_CATEGORY_SQL = ITEM_CTES + """
SELECT category_id, CAST(count(*) AS BIGINT) AS n_items, min(price) AS min_price, max(price) AS max_price,
       avg(CAST(price AS DOUBLE)) AS avg_price, quantile_cont(CAST(price AS DOUBLE), 0.5) AS median_price
FROM (
  SELECT category_id, item_id, arg_max(sale_price, (fetched_at, run_id, category_id, page_no, position)) AS price
  FROM ir WHERE item_id IS NOT NULL AND sale_price IS NOT NULL GROUP BY category_id, item_id
) GROUP BY category_id
"""

APPROX_DISTINCT_ITEMS_SQL = ITEM_CTES + """
SELECT category_id, CAST(count(DISTINCT item_id) AS DOUBLE) AS approx_items
FROM ir WHERE item_id IS NOT NULL GROUP BY category_id
"""

UNSEEN_CATALOG_ITEMS_SQL = ITEM_CTES + """
SELECT c.id, c.sku, c.in_store, c.updated_at
FROM product_catalog c
WHERE c.site_type_id = 5
  AND NOT EXISTS (SELECT 1 FROM ir WHERE ir.item_id IS NOT NULL
                  AND regexp_full_match(c.sku, '[0-9]+') AND ir.item_id = TRY_CAST(c.sku AS BIGINT))
"""

COUNT_NEW_ROWS_SQL = ITEM_CTES + """
, staged AS (
  SELECT run_id, item_id FROM ir
  WHERE json_extract(item, '$.stock') IS NOT NULL AND json_extract(item, '$.name') IS NOT NULL
), skus AS (
  SELECT DISTINCT TRY_CAST(sku AS BIGINT) AS n FROM product_catalog
  WHERE site_type_id = 5 AND regexp_full_match(sku, '[0-9]+')
)
SELECT run_id, CAST(count(*) AS BIGINT) AS staged_rows,
       CAST(count(*) FILTER (WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT n FROM skus WHERE n IS NOT NULL)) AS BIGINT) AS new_rows,
       CAST(count(DISTINCT item_id) FILTER (WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT n FROM skus WHERE n IS NOT NULL)) AS BIGINT) AS new_items
FROM staged GROUP BY run_id
"""

ITEM_HISTORY_SQL = ITEM_CTES + """
, s AS (
  SELECT item_id, fetched_at, run_id, category_id, page_no, position, name, sale_price, flag, upc,
         row_number() OVER (PARTITION BY item_id ORDER BY fetched_at, run_id, category_id, page_no, position) AS seq
  FROM ir WHERE item_id IS NOT NULL
), m AS (
  SELECT *, CASE WHEN lag(name) OVER w IS NOT DISTINCT FROM name
                  AND lag(sale_price) OVER w IS NOT DISTINCT FROM sale_price
                  AND lag(flag) OVER w IS NOT DISTINCT FROM flag
                  AND lag(upc) OVER w IS NOT DISTINCT FROM upc AND seq > 1 THEN 0 ELSE 1 END AS new_run
  FROM s WINDOW w AS (PARTITION BY item_id ORDER BY seq)
), r AS (
  SELECT *, sum(new_run) OVER (PARTITION BY item_id ORDER BY seq) AS run_no FROM m
), g AS (
  SELECT item_id, run_no, arg_min(fetched_at, seq) AS valid_from, arg_min(name, seq) AS name,
         arg_min(sale_price, seq) AS sale_price, arg_min(flag, seq) AS in_store, arg_min(upc, seq) AS upc,
         count(*) AS sightings
  FROM r GROUP BY item_id, run_no
)
SELECT item_id, valid_from, lead(valid_from) OVER (PARTITION BY item_id ORDER BY run_no) AS valid_to,
       name, sale_price, CAST(in_store AS INTEGER) AS in_store, upc, CAST(sightings AS BIGINT) AS sightings
FROM g
"""


def _missing(keys):
    parts = ", ".join(f"CASE WHEN json_extract(item, '$.{k}') IS NULL THEN '{k}' END" for k in sorted(keys))
    return f"list_sort(list_filter([{parts}], lambda x: x IS NOT NULL))"


REJECT_ITEMS_SQL = ITEM_CTES + f"""
, tsn AS (
  SELECT snapshot_id, any_value(body) AS body FROM trend_replies GROUP BY snapshot_id
), titems AS (
  SELECT s.snapshot_id, CAST(u.i + 1 AS INTEGER) AS position, json_extract(s.body, '$.items[' || u.i || ']') AS item
  FROM tsn s, unnest(range(CAST(json_array_length(s.body, '$.items') AS BIGINT))) AS u(i)
  WHERE json_valid(s.body) AND json_type(s.body, '$.items') = 'ARRAY'
), r AS (
  SELECT 'initial' AS profile, run_id, category_id, page_no, CAST(NULL AS BIGINT) AS snapshot_id, position, item_id,
         {_missing(["stock", "name", "parentItemId", "productTrackingUrl", "rhid", "bundle", "clearance",
                    "freeShippingOver35Dollars"])} AS missing_keys
  FROM ir
  UNION ALL
  SELECT 'refresh', run_id, category_id, page_no, NULL, position, item_id, {_missing(["stock", "name"])} FROM ir
  UNION ALL
  SELECT 'trending', NULL, NULL, NULL, snapshot_id, position,
         TRY_CAST(json_extract_string(item, '$.itemId') AS BIGINT),
         {_missing(["itemId", "parentItemId", "name", "categoryPath"])}
  FROM titems
)
SELECT profile, run_id, category_id, CAST(page_no AS INTEGER) AS page_no, snapshot_id, position, item_id, missing_keys
FROM r WHERE len(missing_keys) > 0
"""

PRICE_OUTLIERS_SQL = ITEM_CTES + """
, prices AS (
  SELECT category_id, item_id, arg_max(sale_price, (fetched_at, run_id, category_id, page_no, position)) AS price
  FROM ir WHERE item_id IS NOT NULL AND sale_price IS NOT NULL GROUP BY category_id, item_id
), big AS (
  SELECT category_id FROM prices GROUP BY category_id HAVING count(*) >= 5
), med AS (
  SELECT p.category_id, quantile_cont(CAST(p.price AS DOUBLE), 0.5) AS m FROM prices p JOIN big USING (category_id)
  GROUP BY p.category_id
), dev AS (
  SELECT p.category_id, p.item_id, p.price, med.m, round(abs(CAST(p.price AS DOUBLE) - med.m), 4) AS d
  FROM prices p JOIN med USING (category_id)
), mad AS (
  SELECT category_id, quantile_cont(d, 0.5) AS mad FROM dev GROUP BY category_id
)
SELECT dev.category_id, dev.item_id, dev.price, dev.m AS median, mad.mad
FROM dev JOIN mad USING (category_id)
WHERE mad.mad > 0 AND dev.d > round(3 * mad.mad, 4)
"""

RUN_DIFF_SQL = ITEM_CTES + """
, intact AS (SELECT run_id, category_id FROM st WHERE good = t)
, prev AS (
  SELECT run_id, category_id, lag(run_id) OVER (PARTITION BY category_id ORDER BY run_id) AS prev_run_id FROM intact
), per AS (
  SELECT run_id, category_id, item_id,
         arg_min(name, (page_no, position)) AS name, arg_min(sale_price, (page_no, position)) AS price,
         arg_min(flag, (page_no, position)) AS flag
  FROM ir WHERE item_id IS NOT NULL GROUP BY run_id, category_id, item_id
), n AS (
  SELECT p.run_id, p.category_id, p.prev_run_id, x.item_id, x.name, x.price, x.flag
  FROM prev p JOIN per x ON x.run_id = p.run_id AND x.category_id = p.category_id WHERE p.prev_run_id IS NOT NULL
), o AS (
  SELECT p.run_id, p.category_id, p.prev_run_id, x.item_id, x.name, x.price, x.flag
  FROM prev p JOIN per x ON x.run_id = p.prev_run_id AND x.category_id = p.category_id WHERE p.prev_run_id IS NOT NULL
), b AS (
  SELECT coalesce(n.run_id, o.run_id) AS run_id, coalesce(n.category_id, o.category_id) AS category_id,
         coalesce(n.prev_run_id, o.prev_run_id) AS prev_run_id, coalesce(n.item_id, o.item_id) AS item_id,
         n.item_id IS NOT NULL AS in_new, o.item_id IS NOT NULL AS in_old,
         n.name AS nn, o.name AS onm, n.price AS np, o.price AS op, n.flag AS nf, o.flag AS ofl
  FROM n FULL JOIN o ON n.run_id = o.run_id AND n.category_id = o.category_id AND n.item_id = o.item_id
)
SELECT run_id, category_id, item_id, 'added' AS change, prev_run_id FROM b WHERE NOT in_old
UNION ALL SELECT run_id, category_id, item_id, 'removed', prev_run_id FROM b WHERE NOT in_new
UNION ALL SELECT run_id, category_id, item_id, 'renamed', prev_run_id FROM b WHERE in_new AND in_old AND nn IS DISTINCT FROM onm
UNION ALL SELECT run_id, category_id, item_id, 'price_changed', prev_run_id FROM b WHERE in_new AND in_old AND np IS DISTINCT FROM op
UNION ALL SELECT run_id, category_id, item_id, 'stock_changed', prev_run_id FROM b WHERE in_new AND in_old AND nf IS DISTINCT FROM ofl
"""

REPLAY_DEDUP_STREAM_SQL = """
SELECT DISTINCT run_id, category_id, page_no, fetched_at, landed_at, body FROM item_pages
"""

HOURLY_PULL_STREAM_SQL = """
WITH d AS (SELECT DISTINCT run_id, category_id, page_no, fetched_at, landed_at, body FROM item_pages),
p AS (
  SELECT fetched_at,
         CASE WHEN json_valid(body) AND json_type(body, '$.items') = 'ARRAY' THEN body END AS b FROM d
), it AS (
  SELECT p.fetched_at, json_extract_string(p.b, '$.items[' || u.i || '].stock') AS stock
  FROM p, unnest(range(CAST(coalesce(json_array_length(p.b, '$.items'), 0) AS BIGINT))) AS u(i)
), pages AS (
  SELECT date_trunc('hour', fetched_at) AS h, count(*) AS pages FROM d GROUP BY 1
), items AS (
  SELECT date_trunc('hour', fetched_at) AS h, count(*) AS items,
         sum(CASE WHEN stock IN ('Available', 'available', 'Limited Supply', 'Limited supply', 'Last Few Items')
                  THEN 1 ELSE 0 END) AS in_stock
  FROM it GROUP BY 1
)
SELECT pages.h AS window_start, pages.h + INTERVAL 1 HOUR AS window_end, CAST(pages.pages AS BIGINT) AS pages,
       CAST(coalesce(items.items, 0) AS BIGINT) AS items, CAST(coalesce(items.in_stock, 0) AS BIGINT) AS in_stock
FROM pages LEFT JOIN items USING (h)
"""

STOCK_ALERT_STREAM_SQL = """
WITH d AS (SELECT DISTINCT run_id, category_id, page_no, fetched_at, landed_at, body FROM item_pages),
p AS (
  SELECT run_id, category_id, page_no, fetched_at, landed_at, body FROM d
  WHERE json_valid(body) AND json_type(body, '$.items') = 'ARRAY'
), s AS (
  SELECT TRY_CAST(json_extract_string(p.body, '$.items[' || u.i || '].itemId') AS BIGINT) AS item_id,
         p.run_id, p.category_id, p.page_no, CAST(u.i + 1 AS INTEGER) AS position, p.fetched_at, p.landed_at,
         CASE WHEN json_extract_string(p.body, '$.items[' || u.i || '].stock') IN
              ('Available', 'available', 'Limited Supply', 'Limited supply', 'Last Few Items') THEN 1 ELSE 0 END AS flag
  FROM p, unnest(range(CAST(json_array_length(p.body, '$.items') AS BIGINT))) AS u(i)
), l AS (
  SELECT *, lag(flag) OVER (PARTITION BY item_id ORDER BY landed_at, fetched_at, category_id, page_no, position) AS prev
  FROM s WHERE item_id IS NOT NULL
)
SELECT item_id, run_id, category_id, page_no, position, fetched_at, landed_at,
       CAST(prev AS INTEGER) AS from_flag, CAST(flag AS INTEGER) AS to_flag
FROM l WHERE prev IS NOT NULL AND prev <> flag
"""
