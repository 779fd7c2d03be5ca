"""Reference SQL (DuckDB dialect) for the category-tree, search and quality jobs."""

from shelfline.operators.listings_sql import ITEM_CTES

# newest valid tree, flattened depth-first; ``ord`` is the list of sibling positions from the root
TAXONOMY_CTES = """
WITH RECURSIVE v AS (
  SELECT run_id, fetched_at, body FROM tree_replies
  WHERE json_valid(body) AND json_type(body, '$.categories') = 'ARRAY'
), newest AS (
  SELECT body FROM v ORDER BY fetched_at DESC, run_id DESC LIMIT 1
), nodes(node, ord, parent_ord) AS (
  SELECT json_extract(n.body, '$.categories[' || u.i || ']'), [u.i], NULL::BIGINT[]
  FROM newest n, unnest(range(CAST(json_array_length(n.body, '$.categories') AS BIGINT))) AS u(i)
  UNION ALL
  SELECT json_extract(p.node, '$.children[' || u.i || ']'), list_append(p.ord, u.i), p.ord
  FROM nodes p,
       unnest(range(CAST(CASE WHEN json_type(p.node, '$.children') = 'ARRAY'
                              THEN json_array_length(p.node, '$.children') ELSE 0 END AS BIGINT))) AS u(i)
), tax AS (
  SELECT CAST(row_number() OVER (ORDER BY ord) - 1 AS BIGINT) AS index,
         json_extract_string(node, '$.id') AS category_id, json_extract_string(node, '$.name') AS name,
         json_extract_string(node, '$.path') AS path, node, ord, parent_ord
  FROM nodes
)
"""

# taxonomy steps followed by the item steps, as one WITH list
TAXONOMY_AND_ITEM_CTES = TAXONOMY_CTES + ITEM_CTES.replace("WITH pg AS", ", pg AS", 1)

LOAD_TAXONOMY_SQL = TAXONOMY_CTES + "SELECT index, category_id, name, path FROM tax"

LEAF_CATEGORIES_SQL = TAXONOMY_CTES + """
SELECT index, category_id, name, path FROM tax WHERE json_extract(node, '$.children') IS NULL
"""

ORDER_CATEGORIES_SQL = TAXONOMY_CTES + """
SELECT CAST(row_number() OVER (ORDER BY length(category_id) NULLS FIRST, index) AS INTEGER) AS position,
       index, category_id
FROM tax
"""

CATEGORY_ANCESTORS_SQL = TAXONOMY_CTES + """
SELECT n.index AS node_index, a.index AS ancestor_index, a.category_id AS ancestor_id,
       CAST(len(n.ord) - len(a.ord) AS INTEGER) AS distance
FROM tax n JOIN tax a ON len(a.ord) <= len(n.ord) AND list_slice(n.ord, 1, len(a.ord)) = a.ord
"""

TAXONOMY_VIOLATIONS_SQL = TAXONOMY_CTES + """
, j AS (
  SELECT n.*, p.category_id AS p_id, p.path AS p_path,
         (SELECT count(*) FROM tax d WHERE d.category_id = n.category_id) AS same_id
  FROM tax n LEFT JOIN tax p ON p.ord = n.parent_ord
)
SELECT index, category_id, 'duplicate_id' AS violation FROM j WHERE same_id > 1
UNION ALL
SELECT index, category_id, 'bad_path' FROM j
WHERE path IS NULL OR path IS DISTINCT FROM (CASE WHEN parent_ord IS NULL THEN name ELSE p_path || '/' || name END)
UNION ALL
SELECT index, category_id, 'bad_id_prefix' FROM j
WHERE parent_ord IS NOT NULL AND NOT coalesce(starts_with(category_id, p_id || '_'), false)
UNION ALL
SELECT index, category_id, 'empty_children' FROM j
WHERE json_type(node, '$.children') = 'ARRAY' AND json_array_length(node, '$.children') = 0
UNION ALL
SELECT index, category_id, 'missing_field' FROM j WHERE category_id IS NULL OR name IS NULL OR path IS NULL
"""

PENDING_CATEGORIES_SQL = TAXONOMY_CTES + """
SELECT index, category_id, name, path FROM tax t
WHERE NOT EXISTS (SELECT 1 FROM loaded_products l WHERE l.category_id = t.category_id)
"""

SEARCH_QUALITY_SQL = TAXONOMY_CTES + """
, s AS (
  SELECT run_id, json_valid(body) AS ok,
         CASE WHEN json_valid(body) AND json_type(body, '$.items') = 'ARRAY'
              THEN json_array_length(body, '$.items') ELSE 0 END AS hits,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.items[0].categoryNode') END AS node
  FROM search_replies
)
SELECT run_id, CAST(count(*) AS BIGINT) AS searches,
       CAST(sum(CASE WHEN NOT ok THEN 1 ELSE 0 END) AS BIGINT) AS not_json,
       CAST(sum(CASE WHEN ok AND hits = 0 THEN 1 ELSE 0 END) AS BIGINT) AS no_hit,
       CAST(sum(CASE WHEN ok AND hits >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS multi_hit,
       CAST(sum(CASE WHEN ok AND node IS NOT NULL
                      AND NOT EXISTS (SELECT 1 FROM tax t WHERE t.category_id = s.node) THEN 1 ELSE 0 END) AS BIGINT)
         AS unknown_category
FROM s GROUP BY run_id
"""

RESUME_CATEGORIES_SQL = TAXONOMY_CTES + """
, anchor AS (
  SELECT trim(upc) AS upc FROM product_catalog
  WHERE site_type_id = 5 AND in_store = 1 AND upc IS NOT NULL
  ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 1
), hit AS (
  SELECT json_extract_string(s.body, '$.items[0].categoryNode') AS category_id
  FROM search_replies s JOIN anchor a ON trim(s.upc) = a.upc
  WHERE json_valid(s.body) ORDER BY s.fetched_at DESC, s.run_id DESC LIMIT 1
), pos AS (
  SELECT min(t.index) AS i FROM tax t JOIN hit h ON t.category_id = h.category_id
), start AS (
  SELECT CASE WHEN p.i IS NULL OR p.i = (SELECT max(index) FROM tax) THEN 0 ELSE p.i END AS s
  FROM (SELECT (SELECT i FROM pos) AS i) p
)
SELECT index, category_id, name, path FROM tax WHERE index >= (SELECT s FROM start)
"""

SUBTREE_ITEM_COUNTS_SQL = TAXONOMY_AND_ITEM_CTES + """
, listed AS (SELECT DISTINCT category_id, item_id FROM ir WHERE item_id IS NOT NULL)
SELECT a.index, a.category_id,
       CAST((SELECT count(DISTINCT l.item_id) FROM listed l WHERE l.category_id = a.category_id) AS BIGINT)
         AS direct_items,
       CAST((SELECT count(DISTINCT l.item_id) FROM tax n JOIN listed l ON l.category_id = n.category_id
             WHERE len(a.ord) <= len(n.ord) AND list_slice(n.ord, 1, len(a.ord)) = a.ord) AS BIGINT)
         AS subtree_items
FROM tax a
"""

QUALITY_REPORT_SQL = ITEM_CTES + """
, raw AS (SELECT run_id, count(*) AS n FROM item_pages GROUP BY run_id)
, ps AS (
  SELECT run_id, count(*) AS pages,
         sum(CASE WHEN NOT is_json OR NOT has_items THEN 1 ELSE 0 END) AS bad_pages,
         sum(CASE WHEN landed_at > fetched_at + INTERVAL 60 MINUTE THEN 1 ELSE 0 END) AS late_pages
  FROM pq GROUP BY run_id
), ls AS (
  SELECT run_id, count(*) AS listings, sum(CASE WHEN good <> t THEN 1 ELSE 0 END) AS dropped
  FROM st GROUP BY run_id
), its AS (
  SELECT run_id, count(*) AS items,
         sum(CASE WHEN json_extract(item, '$.stock') IS NULL OR json_extract(item, '$.name') IS NULL
                  THEN 1 ELSE 0 END) AS rejected,
         sum(CASE WHEN upc IS NULL THEN 1 ELSE 0 END) AS no_upc,
         sum(CASE WHEN sale_price IS NULL THEN 1 ELSE 0 END) AS no_price
  FROM ir GROUP BY run_id
)
SELECT raw.run_id, CAST(ps.pages AS BIGINT) AS pages, CAST(raw.n - ps.pages AS BIGINT) AS replayed_rows,
       CAST(ps.bad_pages AS BIGINT) AS bad_pages, CAST(ls.dropped AS BIGINT) AS dropped_listings,
       CAST(ls.listings AS BIGINT) AS listings, CAST(coalesce(its.items, 0) AS BIGINT) AS items,
       CAST(coalesce(its.rejected, 0) AS BIGINT) AS rejected_items, CAST(coalesce(its.no_upc, 0) AS BIGINT) AS no_upc,
       CAST(coalesce(its.no_price, 0) AS BIGINT) AS no_price, CAST(ps.late_pages AS BIGINT) AS late_pages
FROM raw JOIN ps USING (run_id) JOIN ls USING (run_id) LEFT JOIN its USING (run_id)
"""

NEXT_PAGE_REQUESTS_SQL = ITEM_CTES + """
, np AS (
  SELECT run_id, category_id, page_no, json_extract_string(body, '$.nextPage') AS n FROM pq
  WHERE is_json AND json_type(body, '$.nextPage') = 'VARCHAR'
), c AS (
  SELECT *, CASE WHEN strpos(n, 'maxId=') > 0 THEN substr(n, strpos(n, 'maxId=') + 6) END AS tail FROM np
)
SELECT run_id, category_id, page_no,
       CASE WHEN strpos(tail, '&apiKey') > 0 THEN substr(tail, 1, strpos(tail, '&apiKey') - 1) ELSE tail END AS cursor,
       regexp_replace(regexp_replace(n, '([?&])apiKey=[^&#]*&', '\\1', 'g'), '[?&]apiKey=[^&#]*', '', 'g')
         AS next_page_path
FROM c
"""

TAXONOMY_DIFF_SQL = """
WITH RECURSIVE v AS (
  SELECT run_id, fetched_at, body, row_number() OVER (ORDER BY fetched_at, run_id) AS k FROM tree_replies
  WHERE json_valid(body) AND json_type(body, '$.categories') = 'ARRAY'
), nodes(k, node, ord) AS (
  SELECT v.k, json_extract(v.body, '$.categories[' || u.i || ']'), [u.i]
  FROM v, unnest(range(CAST(json_array_length(v.body, '$.categories') AS BIGINT))) AS u(i)
  UNION ALL
  SELECT p.k, json_extract(p.node, '$.children[' || u.i || ']'), list_append(p.ord, u.i)
  FROM nodes p,
       unnest(range(CAST(CASE WHEN json_type(p.node, '$.children') = 'ARRAY'
                              THEN json_array_length(p.node, '$.children') ELSE 0 END AS BIGINT))) AS u(i)
), firsts AS (
  SELECT k, json_extract_string(node, '$.id') AS id,
         arg_min(json_extract_string(node, '$.name'), ord) AS name,
         arg_min(json_extract_string(node, '$.path'), ord) AS path
  FROM nodes WHERE json_extract_string(node, '$.id') IS NOT NULL GROUP BY k, json_extract_string(node, '$.id')
), pairs AS (
  SELECT k, run_id FROM v WHERE k > 1
), newer AS (
  SELECT p.run_id, f.id, f.name, f.path FROM pairs p JOIN firsts f ON f.k = p.k
), older AS (
  SELECT p.run_id, f.id, f.name, f.path FROM pairs p JOIN firsts f ON f.k = p.k - 1
), cmp AS (
  SELECT coalesce(n.run_id, o.run_id) AS run_id, coalesce(n.id, o.id) AS category_id,
         o.name AS old_name, n.name AS new_name, o.path AS old_path, n.path AS new_path,
         o.id IS NOT NULL AS in_old, n.id IS NOT NULL AS in_new
  FROM newer n FULL JOIN older o ON n.run_id = o.run_id AND n.id = o.id
)
SELECT run_id, category_id,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed'
            WHEN old_name IS DISTINCT FROM new_name THEN 'renamed' ELSE 'moved' END AS change,
       old_name, new_name, old_path, new_path
FROM cmp
WHERE NOT in_old OR NOT in_new OR old_name IS DISTINCT FROM new_name OR old_path IS DISTINCT FROM new_path
"""

LISTING_COVERAGE_SQL = ITEM_CTES.replace("WITH pg AS", "WITH RECURSIVE pg AS", 1) + """
, v AS (
  SELECT run_id AS tree_run_id, fetched_at, body FROM tree_replies
  WHERE json_valid(body) AND json_type(body, '$.categories') = 'ARRAY'
), nodes(tree_run_id, node) AS (
  SELECT v.tree_run_id, json_extract(v.body, '$.categories[' || u.i || ']')
  FROM v, unnest(range(CAST(json_array_length(v.body, '$.categories') AS BIGINT))) AS u(i)
  UNION ALL
  SELECT p.tree_run_id, json_extract(p.node, '$.children[' || u.i || ']')
  FROM nodes p,
       unnest(range(CAST(CASE WHEN json_type(p.node, '$.children') = 'ARRAY'
                              THEN json_array_length(p.node, '$.children') ELSE 0 END AS BIGINT))) AS u(i)
), leaves AS (
  SELECT DISTINCT tree_run_id, json_extract_string(node, '$.id') AS category_id FROM nodes
  WHERE json_extract(node, '$.children') IS NULL AND json_extract_string(node, '$.id') IS NOT NULL
), runs AS (
  SELECT run_id, min(fetched_at) AS t FROM item_pages GROUP BY run_id
), serving AS (
  SELECT r.run_id, coalesce(
    (SELECT tree_run_id FROM v WHERE v.fetched_at <= r.t ORDER BY fetched_at DESC, tree_run_id DESC LIMIT 1),
    (SELECT tree_run_id FROM v ORDER BY fetched_at, tree_run_id LIMIT 1)) AS tree_run_id
  FROM runs r
), marked AS (
  SELECT st.run_id, s.tree_run_id, st.good = st.t AS intact, l.category_id IS NOT NULL AS is_leaf
  FROM st JOIN serving s ON s.run_id = st.run_id
  LEFT JOIN leaves l ON l.tree_run_id = s.tree_run_id AND l.category_id = st.category_id
)
SELECT m.run_id, m.tree_run_id,
       CAST((SELECT count(*) FROM leaves l WHERE l.tree_run_id = m.tree_run_id) AS BIGINT) AS leaves,
       CAST(sum(CASE WHEN is_leaf AND intact THEN 1 ELSE 0 END) AS BIGINT) AS intact,
       CAST(sum(CASE WHEN is_leaf AND NOT intact THEN 1 ELSE 0 END) AS BIGINT) AS dropped,
       CAST((SELECT count(*) FROM leaves l WHERE l.tree_run_id = m.tree_run_id)
            - sum(CASE WHEN is_leaf THEN 1 ELSE 0 END) AS BIGINT) AS not_listed,
       CAST(sum(CASE WHEN NOT is_leaf THEN 1 ELSE 0 END) AS BIGINT) AS outside_tree
FROM marked m GROUP BY m.run_id, m.tree_run_id
"""
