"""Reference SQL (DuckDB dialect) for the catalog merge jobs whose output
carries no newly serialized JSON (so text compares exactly)."""

from shelfline.operators.listings_sql import ITEM_CTES

STAGED_CTES = ITEM_CTES + """
, staged AS (
  SELECT ir.*, date_trunc('minute', fetched_at) AS stamp
  FROM ir
  WHERE json_extract(item, '$.stock') IS NOT NULL AND json_extract(item, '$.name') IS NOT NULL
    AND item_id IS NOT NULL
), newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id
                                 ORDER BY stamp DESC, run_id, fetched_at, category_id, page_no, position) AS rn
    FROM staged) WHERE rn = 1
), cat AS (
  SELECT *, CASE WHEN site_type_id = 5 AND regexp_full_match(sku, '[0-9]+') THEN TRY_CAST(sku AS BIGINT) END AS sku_num
  FROM product_catalog
)
"""

CATALOG_COLS = """id, in_store, name, category_path, sku, url, site_type_id, created_at, updated_at, upc,
       unique_attrs, inventory_last_seen_at, orig_thumbnail_url, orig_image_misc_url, brand,
       external_product_id, price, gender, menu_name, category_name, subcategory_name"""

UPDATED_COLS = """c.id, n.flag AS in_store, n.name, c.category_path, c.sku, c.url, c.site_type_id, c.created_at,
       n.stamp AS updated_at, c.upc, c.unique_attrs, n.stamp AS inventory_last_seen_at, c.orig_thumbnail_url,
       c.orig_image_misc_url, c.brand, n.item_id AS external_product_id, n.sale_price AS price, c.gender,
       c.menu_name, c.category_name, c.subcategory_name"""

UPDATE_BY_SKU_SQL = STAGED_CTES + f"""
SELECT {UPDATED_COLS}
FROM cat c JOIN newest n ON c.sku_num = n.item_id
WHERE c.updated_at < n.stamp
"""

UPDATE_BY_NAME_UPC_SQL = STAGED_CTES + f"""
, known AS (
  SELECT s.* FROM staged s WHERE s.item_id IN (SELECT sku_num FROM cat WHERE sku_num IS NOT NULL)
), src AS (
  SELECT * FROM (
    SELECT *, coalesce(name, '') || ' ' || coalesce(upc, '') AS k,
           row_number() OVER (PARTITION BY coalesce(name, '') || ' ' || coalesce(upc, '')
                              ORDER BY stamp DESC, run_id, fetched_at, category_id, page_no, position) AS r
    FROM known) WHERE r = 1
)
SELECT {UPDATED_COLS}
FROM product_catalog c JOIN src n ON coalesce(c.name, '') || ' ' || coalesce(c.upc, '') = n.k
WHERE c.updated_at < n.stamp
"""

BACKFILL_LEVELS_SQL = f"""
WITH c AS (
  SELECT *, site_type_id = 5 AND menu_name IS NULL AS unsplit,
         CASE WHEN category_path ILIKE 'Home Page%' THEN replace(category_path, 'Home Page/', '')
              ELSE category_path END AS cleaned
  FROM product_catalog
)
SELECT id, in_store, name, CASE WHEN unsplit THEN cleaned ELSE category_path END AS category_path, sku, url,
       site_type_id, created_at, updated_at, upc, unique_attrs, inventory_last_seen_at, orig_thumbnail_url,
       orig_image_misc_url, brand, external_product_id, price, gender,
       CASE WHEN unsplit AND sku IS NOT NULL THEN split_part(cleaned, '/', 1) ELSE menu_name END AS menu_name,
       CASE WHEN unsplit AND sku IS NOT NULL THEN split_part(cleaned, '/', 2) ELSE category_name END AS category_name,
       CASE WHEN unsplit AND sku IS NOT NULL THEN split_part(cleaned, '/', 3) ELSE subcategory_name END AS subcategory_name
FROM c
"""

CATALOG_VIOLATIONS_SQL = """
WITH c AS (
  SELECT *, CASE WHEN site_type_id = 5 AND regexp_full_match(sku, '[0-9]+') THEN TRY_CAST(sku AS BIGINT) END AS n
  FROM product_catalog
), d AS (SELECT n FROM c WHERE n IS NOT NULL GROUP BY n HAVING count(*) > 1)
SELECT id, site_type_id, 'null_sku' AS violation FROM c WHERE site_type_id = 5 AND sku IS NULL
UNION ALL SELECT id, site_type_id, 'bad_sku' FROM c WHERE site_type_id = 5 AND sku IS NOT NULL AND NOT regexp_full_match(sku, '[0-9]+')
UNION ALL SELECT id, site_type_id, 'duplicate_sku' FROM c WHERE n IN (SELECT n FROM d)
UNION ALL SELECT id, site_type_id, 'null_updated_at' FROM c WHERE updated_at IS NULL
UNION ALL SELECT id, site_type_id, 'negative_price' FROM c WHERE price < 0
"""

SITE_UPC_OVERLAP_SQL = """
WITH u AS (SELECT DISTINCT site_type_id AS s, trim(upc) AS upc FROM product_catalog WHERE length(trim(upc)) > 0),
n AS (SELECT s, count(*) AS k FROM u GROUP BY s)
SELECT a.s AS site_a, b.s AS site_b, CAST(count(*) AS BIGINT) AS shared_upcs,
       CAST(any_value(na.k) AS BIGINT) AS upcs_a, CAST(any_value(nb.k) AS BIGINT) AS upcs_b
FROM u a JOIN u b ON a.upc = b.upc AND a.s < b.s
JOIN n na ON na.s = a.s JOIN n nb ON nb.s = b.s
GROUP BY a.s, b.s
"""

PULLED_CATEGORIES_SQL = """
SELECT category_id, CAST(count(*) AS BIGINT) AS rows FROM loaded_products GROUP BY category_id
"""

LATEST_CATEGORY_SQL = """
SELECT category_id, created_at FROM loaded_products
ORDER BY created_at DESC, index DESC, category_id DESC LIMIT 1
"""

UPC_CATEGORIES_SQL = """
WITH s AS (
  SELECT trim(upc) AS upc, run_id, fetched_at, json_valid(body) AS ok, body FROM search_replies
  WHERE length(trim(upc)) > 0
), pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY upc ORDER BY fetched_at DESC, run_id DESC) AS r FROM s WHERE ok
  ) WHERE r = 1
)
SELECT u.upc, json_extract_string(p.body, '$.items[0].categoryNode') AS category_id,
       CASE WHEN p.upc IS NULL THEN NULL
            WHEN json_type(p.body, '$.items') = 'ARRAY' THEN CAST(json_array_length(p.body, '$.items') AS INTEGER)
            ELSE 0 END AS hits,
       p.fetched_at
FROM (SELECT DISTINCT upc FROM s) u LEFT JOIN pick p ON p.upc = u.upc
"""

DEDUP_PRODUCTS_SQL = """
SELECT index, in_store, name, category_id, category_path, menu_name, category_name, subcategory_name, url,
       site_type_id, created_at, updated_at, upc, unique_attrs, orig_thumbnail_url, orig_image_misc_url, brand,
       external_product_id, price, gender
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY name, url, category_path, upc
    ORDER BY created_at NULLS FIRST, category_id NULLS FIRST, index NULLS FIRST, in_store NULLS FIRST,
             name NULLS FIRST, category_path NULLS FIRST, menu_name NULLS FIRST, category_name NULLS FIRST,
             subcategory_name NULLS FIRST, url NULLS FIRST, site_type_id NULLS FIRST, updated_at NULLS FIRST,
             upc NULLS FIRST, unique_attrs NULLS FIRST, orig_thumbnail_url NULLS FIRST,
             orig_image_misc_url NULLS FIRST, brand NULLS FIRST, external_product_id NULLS FIRST,
             price NULLS FIRST, gender NULLS FIRST) AS r
  FROM loaded_products
) WHERE r = 1
"""

CATALOG_ATTRS_SQL = """
WITH j AS (
  SELECT id, CASE WHEN json_valid(unique_attrs) THEN unique_attrs END AS v FROM product_catalog
), c AS (
  SELECT id, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS u, coalesce(json_type(v) = 'OBJECT', false) AS is_json
  FROM j
)
SELECT id, is_json,
       CASE WHEN is_json AND json_type(u, '$.stock') = 'VARCHAR' THEN json_extract_string(u, '$.stock') END AS stock,
       CASE WHEN is_json AND json_type(u, '$.parentItemId') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(u, '$.parentItemId') AS BIGINT) END AS parent_item_id,
       CASE WHEN is_json AND json_type(u, '$.clearance') = 'BOOLEAN'
            THEN CAST(json_extract_string(u, '$.clearance') AS BOOLEAN) END AS clearance,
       CASE WHEN is_json AND json_type(u, '$.freeShippingOver35Dollars') = 'BOOLEAN'
            THEN CAST(json_extract_string(u, '$.freeShippingOver35Dollars') AS BOOLEAN) END AS free_shipping_over_35,
       CASE WHEN is_json AND json_type(u, '$.rhid') = 'VARCHAR' THEN json_extract_string(u, '$.rhid')
            WHEN is_json AND json_type(u, '$.rhid') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(u, '$.rhid')
       END AS rhid,
       CASE WHEN is_json AND json_type(u, '$.shortDescription') = 'VARCHAR'
            THEN json_extract_string(u, '$.shortDescription') END AS short_description
FROM c
"""
