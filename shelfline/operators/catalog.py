"""Reports and checks over the product catalog and the flat product loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.scalars import FEED_SITE, in_stock_flag, parse_minute, sku_number, text_key, trimmed, trimmed_or_null
from shelfline.operators import merge
from shelfline.operators.graph import connected_components, stored
from shelfline.sources.tables import LOADED_COLUMNS


def _vtype(v, key):
    return F.schema_of_variant(F.variant_get(v, f"$.{key}", "variant"))


def catalog_attrs(catalog: DataFrame) -> DataFrame:
    """Typed columns from the attribute bag text; the older quote-less text is not JSON."""
    v = F.try_parse_json("unique_attrs")
    df = catalog.select("id", v.alias("v"))
    is_obj = F.coalesce(F.schema_of_variant(F.col("v")).startswith("OBJECT"), F.lit(False))
    v = F.col("v")

    def typed(key, ok, type_):
        return F.when(is_obj & ok, F.try_variant_get(v, f"$.{key}", type_))

    rhid_t = _vtype(v, "rhid")
    return df.select(
        "id", is_obj.alias("is_json"),
        typed("stock", _vtype(v, "stock") == "STRING", "string").alias("stock"),
        typed("parentItemId", _vtype(v, "parentItemId").isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "bigint")
        .alias("parent_item_id"),
        typed("clearance", _vtype(v, "clearance") == "BOOLEAN", "boolean").alias("clearance"),
        typed("freeShippingOver35Dollars", _vtype(v, "freeShippingOver35Dollars") == "BOOLEAN", "boolean")
        .alias("free_shipping_over_35"),
        F.when(is_obj & (rhid_t == "STRING"), F.try_variant_get(v, "$.rhid", "string"))
        .when(is_obj & rhid_t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
              F.try_variant_get(v, "$.rhid", "bigint").cast("string"))
        .when(is_obj & rhid_t.startswith("DECIMAL"),
              F.try_variant_get(v, "$.rhid", "string"))
        .when(is_obj & rhid_t.isin("DOUBLE", "FLOAT"), F.regexp_replace(
            F.try_variant_get(v, "$.rhid", "double").try_cast("decimal(38,15)").cast("string"), r"\.?0+$", "")).alias("rhid"),
        typed("shortDescription", _vtype(v, "shortDescription") == "STRING", "string").alias("short_description"),
    )


def catalog_violations(catalog: DataFrame, site: int = FEED_SITE) -> DataFrame:
    site_row = F.col("site_type_id") == site
    digits = F.col("sku").rlike(r"^[0-9]+\z")
    num = F.regexp_replace("sku", "^0+(?=[0-9])", "")
    dups = catalog.where(site_row & digits).select(num.alias("sku_num")).groupBy("sku_num").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    # other rows get keys of their own, which match nothing and spread over all tasks
    c = catalog.withColumn("sku_num", F.when(site_row & digits, num).otherwise(F.concat(F.lit("-"), F.col("id"))))
    j = c.join(dups.select("sku_num", F.lit(True).alias("dup")), "sku_num", "left")
    checks = {
        "null_sku": site_row & F.col("sku").isNull(),
        "bad_sku": site_row & F.col("sku").isNotNull() & ~digits,
        "duplicate_sku": F.col("dup").isNotNull(),
        "null_updated_at": F.col("updated_at").isNull(),
        "negative_price": F.col("price") < 0,
    }
    arr = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(n)) for n, cond in checks.items()]))
    return j.select("id", "site_type_id", F.explode(arr).alias("violation"))


def product_links(catalog: DataFrame) -> DataFrame:
    """(id, key) edges: a row's trimmed UPC and its normalized name, when non-empty."""
    name_key = text_key("name")
    keys = F.array_compact(F.array(
        F.when(trimmed_or_null("upc").isNotNull(), F.concat(F.lit("u:"), trimmed("upc"))),
        F.when(F.length(name_key) > 0, F.concat(F.lit("n:"), name_key)),
    ))
    return catalog.select("id", F.explode(keys).alias("key"))


def product_clusters(catalog: DataFrame) -> DataFrame:
    """Connected components of rows linked by shared UPC or equal normalized name.

    Every row is linked with the first row of each of its keys, so a key shared by a huge number of rows
    costs one map-side combined minimum and never a pairwise expansion.
    """
    links = stored(product_links(catalog), "product_links")
    first = stored(links.groupBy("key").agg(F.min("id").alias("a")), "product_keys")
    linked = connected_components(links.join(first, "key").select("a", F.col("id").alias("b")))
    names = linked.groupBy("component").agg(F.min("node").alias("label"))
    labels = stored(catalog.select("id").join(linked.join(names, "component").select(F.col("node").alias("id"), "label"), "id", "left")
                    .select("id", F.coalesce("label", "id").alias("label")), "product_labels")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("cluster_id"), "cluster_size")


def cross_site_price_spread(catalog: DataFrame, clusters: DataFrame) -> DataFrame:
    priced = catalog.where(F.col("price").isNotNull()).select("id", "site_type_id", "price") \
        .join(clusters.select("id", "cluster_id"), "id")
    agg = priced.groupBy("cluster_id").agg(
        F.count_distinct("site_type_id").cast("int").alias("sites"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.min_by("site_type_id", F.struct("price", "site_type_id")).alias("cheapest_site"))
    return agg.where(F.col("sites") >= 2).select(
        "cluster_id", "sites", "min_price", "max_price",
        (F.col("max_price") - F.col("min_price")).cast("decimal(13,2)").alias("spread"), "cheapest_site")


def site_upc_overlap(catalog: DataFrame) -> DataFrame:
    """Shared distinct UPCs per pair of sites.

    Each UPC's set of sites is bounded by the number of sites; UPCs are
    first aggregated by their site set, and only the (few) distinct site
    sets are expanded into site pairs.
    """
    upcs = catalog.select("site_type_id", trimmed("upc").alias("upc")).where(F.length("upc") > 0).distinct()
    per_site = upcs.groupBy("site_type_id").agg(F.count(F.lit(1)).alias("n"))
    sets = upcs.groupBy("upc").agg(F.sort_array(F.collect_set("site_type_id")).alias("sites")) \
        .where(F.size("sites") >= 2).groupBy("sites").agg(F.count(F.lit(1)).alias("n_upcs"))
    pairs = sets.select(F.explode("sites").alias("site_a"), "sites", "n_upcs") \
        .select("site_a", F.explode("sites").alias("site_b"), "n_upcs").where(F.col("site_a") < F.col("site_b"))
    shared = pairs.groupBy("site_a", "site_b").agg(F.sum("n_upcs").cast("bigint").alias("shared_upcs"))
    a = per_site.select(F.col("site_type_id").alias("site_a"), F.col("n").alias("upcs_a"))
    b = per_site.select(F.col("site_type_id").alias("site_b"), F.col("n").alias("upcs_b"))
    return shared.join(a, "site_a").join(b, "site_b").select("site_a", "site_b", "shared_upcs", "upcs_a", "upcs_b")


def brand_variants(catalog: DataFrame, products: DataFrame) -> DataFrame:
    brands = catalog.select("brand").unionAll(products.select("brand")).where(F.col("brand").isNotNull())
    spell = brands.groupBy("brand").agg(F.count(F.lit(1)).alias("n"))
    keyed = spell.withColumn("brand_key", text_key("brand"))
    return keyed.groupBy("brand_key").agg(
        F.sort_array(F.collect_list("brand")).alias("variants"), F.sum("n").cast("bigint").alias("rows")
    ).withColumn("n_variants", F.size("variants").cast("int")).where(F.col("n_variants") >= 2) \
        .select("brand_key", "variants", "n_variants", "rows")


def unseen_catalog_items(catalog: DataFrame, items: DataFrame, site: int = FEED_SITE) -> DataFrame:
    listed = items.where(F.col("item_id").isNotNull()).select(F.col("item_id").alias("sku_num")).distinct()
    site_rows = catalog.where(F.col("site_type_id") == site).withColumn("sku_num", sku_number("sku"))
    return site_rows.join(listed, "sku_num", "left_anti").select("id", "sku", "in_store", "updated_at")


DEDUP_KEYS = {
    "default": ["name", "url", "category_path", "upc"],
    "name": ["name"],
    "category": ["name", "category_id", "category_path", "url"],
}


def load_order() -> Column:
    """The order of flat product rows: created_at text, category_id, index, then the remaining columns; NULLs first."""
    head = ["created_at", "category_id", "index"]
    return F.struct(*head, *[c for c in LOADED_COLUMNS if c not in head])


def dedup_products(products: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """First row per key in :func:`load_order`; NULL key parts are equal."""
    keys = keys or DEDUP_KEYS["default"]
    picked = products.groupBy(*keys).agg(F.min_by(F.struct(*LOADED_COLUMNS), load_order()).alias("r"))
    return picked.select(*[F.col(f"r.{c}").alias(c) for c in LOADED_COLUMNS])


def load_into_catalog(products: DataFrame, catalog: DataFrame, site: int = FEED_SITE) -> DataFrame:
    """The next catalog after merging the flat products of a full load by SKU.

    Path levels are split anew from each path, not taken over: a load may have copied them from another product.
    """
    source = products.where(F.col("external_product_id").isNotNull()).withColumns({
        "item_id": F.col("external_product_id"), "stamp": parse_minute("updated_at"), "arrival": load_order(), "in_store_boolean": in_stock_flag("in_store")})
    return merge.backfill_levels(merge.merge_versions(catalog, merge.item_versions(source), site), site)


def pulled_categories(products: DataFrame) -> DataFrame:
    return products.groupBy("category_id").agg(F.count(F.lit(1)).alias("rows"))


def latest_category(products: DataFrame) -> DataFrame:
    """Where a restarted load continues: the newest loaded row's category (no row when empty)."""
    pick = products.agg(F.max_by(F.struct("category_id", "created_at"),
                                 F.struct("created_at", "index", "category_id")).alias("r"))
    return pick.where(F.col("r").isNotNull()).select("r.category_id", "r.created_at")


def append_history(products: DataFrame, staged: DataFrame) -> DataFrame:
    """Older flat rows stacked with staged rows, aligned by column name."""
    old = products.select(*LOADED_COLUMNS).withColumn("in_store_boolean", F.lit(None).cast("int")) \
        .withColumn("source", F.lit("loaded"))
    new = staged.drop("run_id", "page_no", "position").withColumn("source", F.lit("staged"))
    return old.unionByName(new, allowMissingColumns=True).select(*LOADED_COLUMNS, "in_store_boolean", "source")
