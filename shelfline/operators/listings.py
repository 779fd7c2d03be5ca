"""Category listings: paged item replies, their completeness and their items.

A listing is the set of pages one run fetched for one category.  Page
replies can be replayed (identical rows), be HTML or cut-off JSON, lack
the ``items`` array, or be missing.  A listing is *intact* when pages 1
to T all exist as JSON with an items array, T being page 1's
``totalPages`` (at least 1).  Only intact listings yield items, because
the load writes a category only after its last page arrived.

Plan shape: reports that need no whole items parse each reply in the scan,
keep a few numbers of it (:func:`page_facts`), and only then remove replays,
so no body is ever shuffled.  Jobs that need the items shuffle each page
once, on its key.  Listing completeness is aggregated over narrow per-page
rows with map-side combination.  The small status table is joined back on
(run_id, category_id); adaptive execution turns that join into a broadcast
when the status table is small and splits hot keys otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.scalars import in_stock_flag, wall_micros
from shelfline.operators.variant import field, is_number, is_object, json_value
from shelfline.session import checkpoint_dir

PAGE_KEY = ["run_id", "category_id", "page_no"]
LISTING_KEY = ["run_id", "category_id"]
ARRIVAL = ["run_id", "fetched_at", "category_id", "page_no", "position"]


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per (run_id, category_id, page_no): replayed copies removed."""
    return pages.dropDuplicates(PAGE_KEY)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each reply body once.

    Adds ``doc`` (variant, NULL when the body is not JSON), ``is_json``,
    ``items`` (array of item variants, NULL when there is no items array),
    ``total_pages`` (page's numeric totalPages, floored, else NULL) and
    ``next_page`` (string nextPage or NULL).
    """
    doc = json_value("body")
    parsed = pages.withColumn("doc", doc)
    d = F.col("doc")
    tp = F.variant_get(d, "$.totalPages", "variant")
    nxt = F.variant_get(d, "$.nextPage", "variant")
    return parsed.select(
        "*",
        d.isNotNull().alias("is_json"),
        F.try_variant_get(d, "$.items", "array<variant>").alias("items"),
        F.when(is_number(tp), F.floor(field(d, "totalPages", "double")).try_cast("int")).alias("total_pages"),
        F.when(F.schema_of_variant(nxt) == "STRING", field(d, "nextPage", "string")).alias("next_page"),
    )


def page_facts(pages: DataFrame, **measures: Column) -> DataFrame:
    """One narrow row per distinct page, stored once: its key, times, what a listing check needs, and ``measures``.

    A measure is computed from the columns of :func:`parse_pages` where the reply is read.
    """
    facts = parse_pages(pages).select(
        *PAGE_KEY, "fetched_at", "landed_at", "is_json", F.col("items").isNotNull().alias("has_items"), "total_pages",
        F.coalesce(F.size("items"), F.lit(0)).alias("n_items"), *[m.alias(name) for name, m in measures.items()])
    checkpoint_dir(pages.sparkSession)
    return facts.dropDuplicates(PAGE_KEY).checkpoint(eager=True)


def item_objects() -> Column:
    """The items of a parsed page that are objects; no others count as items."""
    return F.filter("items", is_object)


def counted_pages(facts: DataFrame) -> DataFrame:
    """``facts`` of the pages 1..T of intact listings."""
    status = listing_status(facts).where("intact").select(*LISTING_KEY, "pages_expected")
    return facts.join(status, LISTING_KEY).where((F.col("page_no") >= 1) & (F.col("page_no") <= F.col("pages_expected")))


def page_summary(parsed: DataFrame) -> DataFrame:
    """Narrow per-page facts (no body), for listing-level checks."""
    if "has_items" in parsed.columns:
        return parsed.select(*PAGE_KEY, "is_json", "has_items", "total_pages", "n_items")
    return parsed.select(
        *PAGE_KEY,
        "is_json",
        F.col("items").isNotNull().alias("has_items"),
        "total_pages",
        F.coalesce(F.size("items"), F.lit(0)).alias("n_items"),
    )


def listing_status(parsed: DataFrame) -> DataFrame:
    """One row per listing with its page count T, completeness and failure reason.

    Columns: run_id, category_id, pages_expected (T), total_pages (page 1's
    raw totalPages or NULL), pages_present, intact, reason (NULL when intact;
    else not_json, no_items or missing_page, the first that applies).
    """
    summ = page_summary(parsed)
    first = summ.where(F.col("page_no") == 1).select(
        *LISTING_KEY, F.col("total_pages").alias("page1_total"))
    t = F.greatest(F.lit(1), F.coalesce(F.col("page1_total"), F.lit(1)))
    counted = (F.col("page_no") >= 1) & (F.col("page_no") <= F.col("pages_expected"))
    good = counted & F.col("is_json") & F.col("has_items")
    agg = (
        summ.join(first, LISTING_KEY, "left")
        .withColumn("pages_expected", t)
        .groupBy(*LISTING_KEY)
        .agg(
            F.max("pages_expected").alias("pages_expected"),
            F.max("page1_total").alias("total_pages"),
            F.count(F.lit(1)).alias("pages_present"),
            F.sum(good.cast("int")).alias("good_pages"),
            F.sum(counted.cast("int")).alias("counted_present"),
            F.max(counted & ~F.col("is_json")).alias("any_not_json"),
            F.max(counted & F.col("is_json") & ~F.col("has_items")).alias("any_no_items"),
        )
    )
    reason = (
        F.when(F.col("any_not_json"), F.lit("not_json"))
        .when(F.col("any_no_items"), F.lit("no_items"))
        .when(F.col("counted_present") < F.col("pages_expected"), F.lit("missing_page"))
    )
    return agg.select(
        *LISTING_KEY,
        "pages_expected",
        "total_pages",
        F.col("pages_present").cast("int").alias("pages_present"),
        (F.col("good_pages") == F.col("pages_expected")).alias("intact"),
        reason.alias("reason"),
    )


def parsed_distinct_pages(pages: DataFrame, materialize: bool = True) -> DataFrame:
    """De-duplicated pages, parsed, without the body text.

    With ``materialize`` the parsed pages are written once to the shared
    checkpoint folder: the listing check and the item explode both read
    that binary form instead of parsing every JSON body twice, and the
    lineage (scan, replay shuffle, parse) is cut, so a lost executor later
    does not force a re-parse.
    """
    parsed = parse_pages(distinct_pages(pages)).drop("body", "doc")
    if materialize:
        checkpoint_dir(parsed.sparkSession)
        parsed = parsed.checkpoint(eager=True)
    return parsed


def intact_pages(pages: DataFrame, materialize: bool = True) -> DataFrame:
    """Parsed, de-duplicated pages of intact listings, only the counted pages 1..T."""
    parsed = parsed_distinct_pages(pages, materialize)
    status = listing_status(parsed).where("intact").select(*LISTING_KEY, "pages_expected")
    return (
        parsed.join(status, LISTING_KEY, "inner")
        .where((F.col("page_no") >= 1) & (F.col("page_no") <= F.col("pages_expected")))
        .drop("pages_expected")
    )


def listing_items(pages: DataFrame, intact: DataFrame | None = None) -> DataFrame:
    """One row per item object on a counted page of an intact listing.

    Columns: run_id, category_id, page_no, position (1-based), fetched_at,
    landed_at, item (variant).  An item listed in two categories gives two rows.
    ``intact`` may pass an already computed :func:`intact_pages` result.
    """
    ok = intact if intact is not None else intact_pages(pages)
    return ok.select(
        "run_id", "category_id", "page_no", "fetched_at", "landed_at",
        F.posexplode("items").alias("pos", "item"),
    ).where(is_object(F.col("item"))).select(
        "run_id", "category_id", "page_no", (F.col("pos") + 1).alias("position"),
        "fetched_at", "landed_at", "item",
    )


def typed_item_columns(item: Column) -> list[Column]:
    return [
        field(item, "itemId", "bigint").alias("item_id"),
        field(item, "parentItemId", "bigint").alias("parent_item_id"),
        field(item, "name", "string").alias("name"),
        field(item, "upc", "string").alias("upc"),
        field(item, "salePrice", "decimal(12,2)").alias("sale_price"),
        field(item, "stock", "string").alias("stock"),
        field(item, "categoryPath", "string").alias("category_path"),
    ]


ITEM_ROW_COLUMNS = ["run_id", "category_id", "page_no", "position", "item_id", "parent_item_id",
                    "name", "upc", "sale_price", "stock", "category_path", "fetched_at"]


def item_rows(pages: DataFrame, keep_item: bool = False) -> DataFrame:
    """Typed item rows of intact listings (see module docstring)."""
    items = listing_items(pages)
    extra = ["landed_at", "item"] if keep_item else []
    return items.select("run_id", "category_id", "page_no", "position",
                        *typed_item_columns(F.col("item")), "fetched_at", *extra)


def corrupt_categories(pages: DataFrame) -> DataFrame:
    """Listings dropped whole, with the first failing check."""
    status = listing_status(page_facts(pages))
    return status.where(~F.col("intact")).select(
        "run_id", "category_id", "reason", "pages_present", "total_pages")


def missing_pages(pages: DataFrame) -> DataFrame:
    """Page numbers 2..T that a listing announced on a readable page 1 but never delivered."""
    parsed = page_facts(pages)
    first = parsed.where((F.col("page_no") == 1) & (F.col("total_pages") >= 2)).select(
        *LISTING_KEY, F.explode(F.sequence(F.lit(2), F.col("total_pages"))).alias("page_no"))
    present = parsed.select(*PAGE_KEY)
    return first.join(present, PAGE_KEY, "left_anti")


def next_page_requests(pages: DataFrame) -> DataFrame:
    """Paging cursor of every page whose reply links to a next page."""
    from shelfline.functions.scalars import drop_api_key, page_cursor

    parsed = parse_pages(pages).where(F.col("next_page").isNotNull()).select(*PAGE_KEY, "next_page").dropDuplicates(PAGE_KEY)
    return parsed.select(*PAGE_KEY, page_cursor("next_page").alias("cursor"),
                         drop_api_key("next_page").alias("next_page_path"))


def late_replies(pages: DataFrame, lateness_minutes: int = 60) -> DataFrame:
    """Page replies that landed more than ``lateness_minutes`` after they were fetched."""
    d = distinct_pages(pages.drop("body"))
    late = F.col("landed_at") > F.col("fetched_at") + F.make_dt_interval(mins=F.lit(lateness_minutes))
    delay = F.floor((wall_micros("landed_at") - wall_micros("fetched_at")) / F.lit(60_000_000)).cast("bigint")
    return d.where(late).select(*PAGE_KEY, "fetched_at", "landed_at", delay.alias("delay_minutes"))


def replay_counts(pages: DataFrame) -> DataFrame:
    """One row per distinct page reply with the number of identical copies, body kept."""
    return pages.groupBy(*PAGE_KEY).agg(
        F.first("fetched_at").alias("fetched_at"),
        F.first("landed_at").alias("landed_at"),
        F.first("body").alias("body"),
        F.count(F.lit(1)).alias("copies"),
    )


def pull_counts(pages: DataFrame) -> DataFrame:
    """Pages, items, in-stock items and distinct items per intact listing (empty ones included)."""
    marks = F.transform(item_objects(), lambda x: F.struct(
        field(x, "itemId", "bigint").alias("item_id"), in_stock_flag(field(x, "stock", "string")).alias("flag")))
    facts = page_facts(pages, marks=marks)
    status = listing_status(facts).where("intact").select(*LISTING_KEY, "pages_expected")
    items = counted_pages(facts).select(*LISTING_KEY, F.explode("marks").alias("m")).groupBy(*LISTING_KEY).agg(
        F.count(F.lit(1)).alias("items"), F.sum("m.flag").cast("bigint").alias("in_stock"), F.count_distinct("m.item_id").alias("distinct_items"))
    return (
        status.join(items, LISTING_KEY, "left")
        .select(*LISTING_KEY, F.col("pages_expected").cast("int").alias("pages"),
                F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
                F.coalesce("in_stock", F.lit(0)).cast("bigint").alias("in_stock"),
                F.coalesce("distinct_items", F.lit(0)).cast("bigint").alias("distinct_items"))
    )
