"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each statement reads the raw tables as views under their own names.  The
statements live beside the code of the jobs they describe; this module
only gathers them by job name.
"""

from __future__ import annotations

from shelfline.operators import listings_sql as L
from shelfline.operators import merge_sql as M
from shelfline.operators import taxonomy_sql as X
from shelfline.operators import trending_sql as T


def all_sql() -> dict[str, str]:
    return {
        "item_rows": L.ITEM_ROWS_SQL,
        "corrupt_categories": L.CORRUPT_CATEGORIES_SQL,
        "pull_counts": L.PULL_COUNTS_SQL,
        "missing_pages": L.MISSING_PAGES_SQL,
        "late_replies": L.LATE_REPLIES_SQL,
        "dedup_replays": L.DEDUP_REPLAYS_SQL,
        "multi_category_items": L.MULTI_CATEGORY_ITEMS_SQL,
        "upc_conflicts": L.UPC_CONFLICTS_SQL,
        "first_seen_items": L.FIRST_SEEN_ITEMS_SQL,
        "price_changes": L.PRICE_CHANGES_SQL,
        "stock_transitions": L.STOCK_TRANSITIONS_SQL,
        "menu_stock_rate": L.MENU_STOCK_RATE_SQL,
        "price_stats_by_category": L.PRICE_STATS_BY_CATEGORY_SQL,
        "approx_distinct_items": L.APPROX_DISTINCT_ITEMS_SQL,
        "unseen_catalog_items": L.UNSEEN_CATALOG_ITEMS_SQL,
        "count_new_rows": L.COUNT_NEW_ROWS_SQL,
        "item_history": L.ITEM_HISTORY_SQL,
        "update_by_sku": M.UPDATE_BY_SKU_SQL,
        "update_by_name_upc": M.UPDATE_BY_NAME_UPC_SQL,
        "backfill_levels": M.BACKFILL_LEVELS_SQL,
        "catalog_violations": M.CATALOG_VIOLATIONS_SQL,
        "site_upc_overlap": M.SITE_UPC_OVERLAP_SQL,
        "pulled_categories": M.PULLED_CATEGORIES_SQL,
        "latest_category": M.LATEST_CATEGORY_SQL,
        "upc_categories": M.UPC_CATEGORIES_SQL,
        "dedup_products": M.DEDUP_PRODUCTS_SQL,
        "trending_rank_changes": T.TRENDING_RANK_CHANGES_SQL,
        "trending_streaks": T.TRENDING_STREAKS_SQL,
        "trending_catalog_gaps": T.TRENDING_CATALOG_GAPS_SQL,
        "trending_price_gap": T.TRENDING_PRICE_GAP_SQL,
        "load_taxonomy": X.LOAD_TAXONOMY_SQL,
        "leaf_categories": X.LEAF_CATEGORIES_SQL,
        "order_categories": X.ORDER_CATEGORIES_SQL,
        "category_ancestors": X.CATEGORY_ANCESTORS_SQL,
        "taxonomy_violations": X.TAXONOMY_VIOLATIONS_SQL,
        "pending_categories": X.PENDING_CATEGORIES_SQL,
        "search_quality": X.SEARCH_QUALITY_SQL,
        "resume_categories": X.RESUME_CATEGORIES_SQL,
        "subtree_item_counts": X.SUBTREE_ITEM_COUNTS_SQL,
        "quality_report": X.QUALITY_REPORT_SQL,
        "next_page_requests": X.NEXT_PAGE_REQUESTS_SQL,
        "taxonomy_diff": X.TAXONOMY_DIFF_SQL,
        "catalog_attrs": M.CATALOG_ATTRS_SQL,
        "reject_items": L.REJECT_ITEMS_SQL,
        "listing_coverage": X.LISTING_COVERAGE_SQL,
        "price_outliers": L.PRICE_OUTLIERS_SQL,
        "run_diff": L.RUN_DIFF_SQL,
    }


def stream_sql() -> dict[str, str]:
    """Final results of stream jobs over a whole table, for checking the streams."""
    return {
        "replay_dedup_stream": L.REPLAY_DEDUP_STREAM_SQL,
        "hourly_pull_stream": L.HOURLY_PULL_STREAM_SQL,
        "stock_alert_stream": L.STOCK_ALERT_STREAM_SQL,
    }
