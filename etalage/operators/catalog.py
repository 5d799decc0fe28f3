"""Catalog jobs over the four stores: stacking, filtering, search, paging and counts.

Each store has its own id sequence, so a product is keyed by (store, product_id).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from etalage.functions.columns import norm_name
from etalage.functions.ranking import add_positions, add_sorted_positions, id_bucket

# The shop's stores, in the order they are listed.
STORES = ("main", "corner", "sneakers", "kids")
# Merchandising labels carried by products.
KNOWN_STORE_TYPES = ("adult", "kids", "sneakers", "cpcompany")
# _actiontype values that mark a corner product as deleted.
DELETE_MARKERS = ("hardDelete", "delete", "permDelete")
# Store order used to find the store holding a bare product id (stock and webhooks).
DEFAULT_PRIORITY = ("corner", "sneakers", "kids", "main")

CATALOG_REPORT_COLUMNS = (
    "store", "product_id", "name", "price", "old_price", "category_id", "brand_id",
    "brand", "store_type", "active", "featured", "new", "_actiontype", "stock_status",
    "last_stock_update", "created_at",
)


def unify_catalog(products: DataFrame) -> DataFrame:
    """One row per (store, product_id); repeated rows collapse, values untouched."""
    return (products.dropDuplicates(["store", "id"])
            .withColumnRenamed("id", "product_id"))


def catalog_keys(catalog: DataFrame) -> DataFrame:
    return catalog.select("store", "product_id")


def live_filter() -> Column:
    return ((F.col("active") == F.lit(True))
            & F.col("store_type").isNotNull()
            & (F.col("store_type") != F.lit("deleted"))
            & (F.col("_actiontype").isNull() | ~F.col("_actiontype").isin(*DELETE_MARKERS)))


def live_catalog(catalog: DataFrame) -> DataFrame:
    """Active products with a real label and no delete marker."""
    return catalog.filter(live_filter())


def filter_catalog(catalog: DataFrame, category_id: int | None = 3, brand_id: int | None = None,
                   brand: str | None = None, min_price: str | float | None = "50.00",
                   max_price: str | float | None = "150.00", featured: bool | None = None,
                   store_type: str | None = None) -> DataFrame:
    """Active products matching every given filter; a None filter is skipped."""
    return catalog.filter(filter_catalog_condition(category_id, brand_id, brand, min_price, max_price,
                                                   featured, store_type))


def filter_catalog_condition(category_id: int | None = 3, brand_id: int | None = None,
                             brand: str | None = None, min_price: str | float | None = "50.00",
                             max_price: str | float | None = "150.00", featured: bool | None = None,
                             store_type: str | None = None) -> Column:
    cond = F.col("active") == F.lit(True)
    if category_id is not None:
        cond &= F.col("category_id") == F.lit(category_id)
    if brand_id is not None:
        cond &= F.col("brand_id") == F.lit(brand_id)
    elif brand is not None:
        cond &= F.col("brand") == F.lit(brand)
    if min_price is not None:
        cond &= F.col("price") >= F.lit(str(min_price)).cast("decimal(10,2)")
    if max_price is not None:
        cond &= F.col("price") <= F.lit(str(max_price)).cast("decimal(10,2)")
    if featured is not None:
        cond &= F.col("featured") == F.lit(featured)
    if store_type is not None:
        cond &= F.col("store_type") == F.lit(store_type)
    return cond


def contains_ignore_case(col: Column, term: str) -> Column:
    """Case-insensitive LIKE '%term%'; % and _ in the term stay wildcards."""
    pattern = F.concat(F.lit("%"), F.lower(F.lit(term)), F.lit("%"))
    return F.coalesce(F.like(F.lower(col), pattern), F.lit(False))


def search_condition(term: str = "veste") -> Column:
    return contains_ignore_case(F.col("name"), term) | contains_ignore_case(F.col("description"), term)


def search_catalog(catalog: DataFrame, term: str = "veste") -> DataFrame:
    """Products whose name or description contains term, ignoring case."""
    return catalog.filter(search_condition(term)).withColumn("in_name", contains_ignore_case(F.col("name"), term))


def filter_by_variant(exploded: DataFrame, color: str | None = "noir", size: str | None = "M",
                      in_stock: bool | None = True) -> DataFrame:
    """(store, product_id) having a variant of the colour, one of the size, and stock.

    The colour and size may be met by different variants of the same product.
    """
    checks = []
    if color is not None:
        checks.append(F.bool_or(F.lower(F.col("color")) == F.lower(F.lit(color))).alias("c"))
    if size is not None:
        checks.append(F.bool_or(F.col("size") == F.lit(size)).alias("s"))
    if in_stock:
        checks.append(F.bool_or(F.col("stock") > 0).alias("k"))
    checks.append(F.count(F.lit(1)).alias("n"))
    grouped = exploded.groupBy("store", "product_id").agg(*checks)
    cond = F.col("n") > 0
    for name in [c for c, v in (("c", color), ("s", size)) if v is not None] + (["k"] if in_stock else []):
        cond &= F.coalesce(F.col(name), F.lit(False))
    return grouped.filter(cond).select("store", "product_id")


def _with_totals(page: DataFrame, candidates: DataFrame, size: int) -> DataFrame:
    # The count is a one-row aggregate attached as a scalar subquery, not a join.
    total = candidates.agg(F.count(F.lit(1))).scalar()
    return (page.withColumn("total_items", total.cast("bigint"))
            .withColumn("total_pages", F.ceil(F.col("total_items") / F.lit(size)).cast("bigint")))


def browse_condition() -> Column:
    return ((F.col("active") == F.lit(True))
            & (((F.col("store") == "main") & (F.col("store_type") == "adult"))
               | F.col("store").isin("sneakers", "kids")))


def browse_candidates(catalog: DataFrame) -> DataFrame:
    return catalog.filter(browse_condition())


def browse_catalog(catalog: DataFrame, sort: str = "price", page: int = 2,
                   size: int = 50) -> DataFrame:
    """One page of adult, sneakers and kids products, with page totals.

    sort is 'price' (ascending) or 'name' (French collation). Only the page's
    rows are sorted out of each partition (a top-k), never the whole catalog.
    """
    size = max(1, min(int(size), 100))
    page = max(1, int(page))
    candidates = browse_candidates(catalog)
    first = F.collate(F.col("name"), "fr") if sort == "name" else F.col("price")
    order = [first.asc_nulls_last(), F.col("store").asc(), F.col("product_id").asc()]
    offset = (page - 1) * size
    rows = candidates.orderBy(*order).offset(offset).limit(size)
    numbered = rows.withColumn(
        "position", (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("bigint"))
    return _with_totals(numbered, candidates, size).select(
        "position", "store", "product_id", "name", "price", "total_items", "total_pages")


def list_records(editorial: DataFrame, brands: DataFrame, categories: DataFrame, catalog: DataFrame) -> DataFrame:
    """The shop's sorted lists, each numbered from 1: active archives by latest date, and names in French order.

    Lists: 'archives', 'brands', 'categories' and 'products' (all candidates of
    browse_catalog). Undated archives come last. Ties go by store, then by id.
    """
    archives = (editorial.filter((F.col("kind") == "archive") & (F.col("is_active") == F.lit(True)))
                .select(F.lit("archives").alias("list"), F.col("id").alias("record_id"), "name", F.col("date").alias("_date")))

    def by_name(label: str, rows: DataFrame, record_id: str, *more: str) -> DataFrame:
        return rows.select(F.lit(label).alias("list"), F.col(record_id).alias("record_id"), "name", F.col("name").alias("_name"), *more)

    rows = archives
    for names in (by_name("brands", brands, "id"), by_name("categories", categories, "id"),
                  by_name("products", browse_candidates(catalog), "product_id", "store")):
        rows = rows.unionByName(names, allowMissingColumns=True)
    order = [F.col("_date").desc_nulls_last(), F.collate("_name", "fr").asc_nulls_last(), F.col("store"), F.col("record_id")]
    return add_sorted_positions(rows, order, ["list"]).select("list", "position", "store", "record_id", "name")


def paginate(df: DataFrame, order_cols: Sequence[Column], bucket: Column,
             size: int = 50) -> DataFrame:
    """Every row with its position, page and page flags at `size` rows per page."""
    size = max(1, min(int(size), 100))
    numbered = add_positions(df, order_cols, bucket)
    paged = _with_totals(numbered, df, size)
    return (paged.withColumn("page", F.ceil(F.col("position") / F.lit(size)).cast("bigint"))
            .withColumn("has_next", F.col("page") < F.col("total_pages"))
            .withColumn("has_previous", F.col("page") > 1))


def paginate_catalog(catalog: DataFrame, size: int = 50) -> DataFrame:
    """Live products by (store, product_id), fifty to a page."""
    live = live_catalog(catalog).select("store", "product_id")
    store_rank = F.array_position(F.array(*[F.lit(s) for s in sorted(STORES)]), F.col("store"))
    bucket = store_rank * F.lit(1 << 40) + id_bucket(F.col("product_id"))
    return paginate(live, [F.col("store"), F.col("product_id")], bucket, size).select(
        "store", "product_id", "position", "page", "total_items", "total_pages",
        "has_next", "has_previous")


def sitemap_feed(catalog: DataFrame, limit: int = 200) -> DataFrame:
    """First `limit` products (at most 1000) by store then id, inactive included."""
    n = max(0, min(int(limit), 1000))
    order = [F.col("store").asc(), F.col("product_id").asc()]
    top = catalog.select("store", "product_id").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "store", "product_id",
                      F.col("product_id").cast("string").alias("id_text"))


def all_brand_names(products: DataFrame, brands: DataFrame) -> DataFrame:
    """Distinct brand names from product text and the brands table, compared exactly."""
    from_products = (products.filter(F.col("brand").isNotNull())
                     .select(F.col("brand").alias("name"), F.lit(False).alias("in_table")))
    from_table = brands.select("name", F.lit(True).alias("in_table"))
    return (from_products.unionByName(from_table).groupBy("name")
            .agg(F.bool_or("in_table").alias("in_table")))


def brand_membership(catalog: DataFrame, brands: DataFrame) -> DataFrame:
    """(brand_id, store, product_id) by brand id, or by brand text matching the name.

    Two equi-joins replace the OR condition, so no nested-loop join is needed.
    """
    by_id = catalog.filter(F.col("brand_id").isNotNull()).join(
        brands.select(F.col("id").alias("_bid")), F.col("brand_id") == F.col("_bid"))
    named = brands.select(F.col("id").alias("_bid"), norm_name(F.col("name")).alias("_bname"))
    by_text = (catalog.filter(F.col("brand").isNotNull())
               .withColumn("_text", norm_name(F.col("brand")))
               .join(named, F.col("_text") == F.col("_bname")).drop("_text", "_bname"))
    cols = [c for c in catalog.columns]
    return (by_id.select(*cols, "_bid").unionByName(by_text.select(*cols, "_bid"))
            .dropDuplicates(["_bid", "store", "product_id"])
            .withColumnRenamed("_bid", "member_brand_id"))


def brand_products(catalog: DataFrame, brands: DataFrame) -> DataFrame:
    return brand_membership(catalog, brands).select(
        F.col("member_brand_id").alias("brand_id"), "store", "product_id", "name")


def resolve_products(refs: DataFrame, catalog: DataFrame,
                     priority: Sequence[str] = DEFAULT_PRIORITY) -> DataFrame:
    """Resolve (hint, product_id) refs to a store: the hint if it holds the id,
    else the first store in `priority` holding it, else null."""
    rank = F.array_position(F.array(*[F.lit(s) for s in priority]), F.col("_store"))
    holders = catalog.select(F.col("store").alias("_store"), F.col("product_id").alias("_pid"))
    joined = refs.join(holders, refs["product_id"] == holders["_pid"], "left")
    resolved = joined.groupBy("hint", "product_id").agg(
        F.bool_or(F.col("_store") == F.col("hint")).alias("_hint_ok"),
        F.min_by(F.col("_store"), F.when(rank > 0, rank)).alias("_first"))
    return resolved.select(
        "hint", "product_id",
        F.when(F.coalesce(F.col("_hint_ok"), F.lit(False)), F.col("hint"))
        .otherwise(F.col("_first")).alias("store"))


def stock_request_refs(requests: DataFrame) -> DataFrame:
    return (requests.filter((F.col("kind") == "stock_update") & F.col("product_id").isNotNull())
            .select(F.col("store").alias("hint"), "product_id").distinct())


def _store_list(spark: SparkSession, stores: Sequence[str], name: str = "store") -> DataFrame:
    return spark.createDataFrame([(s,) for s in stores], f"{name} string")


def store_stats(catalog: DataFrame) -> DataFrame:
    """Active and new counts for main (adult only), sneakers and kids; all three listed."""
    eligible = catalog.filter(((F.col("store") == "main") & (F.col("store_type") == "adult"))
                              | F.col("store").isin("sneakers", "kids"))
    counts = eligible.groupBy("store").agg(
        F.count_if(F.col("active") == F.lit(True)).alias("active_count"),
        F.count_if((F.col("active") == F.lit(True)) & (F.col("new") == F.lit(True))).alias("new_count"))
    stores = _store_list(catalog.sparkSession, ("main", "sneakers", "kids"))
    return (stores.join(counts, "store", "left")
            .select("store", F.coalesce("active_count", F.lit(0)).cast("bigint").alias("active_count"),
                    F.coalesce("new_count", F.lit(0)).cast("bigint").alias("new_count")))


def store_type_stats(catalog: DataFrame) -> DataFrame:
    """Total and new live main products per label; the four known labels always appear."""
    counts = (live_catalog(catalog).filter(F.col("store") == "main").groupBy("store_type")
              .agg(F.count(F.lit(1)).alias("total"),
                   F.count_if(F.col("new") == F.lit(True)).alias("new_count")))
    known = _store_list(catalog.sparkSession, KNOWN_STORE_TYPES, "store_type")
    return (known.join(counts, "store_type", "full")
            .select("store_type", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
                    F.coalesce("new_count", F.lit(0)).cast("bigint").alias("new_count")))


def catalog_health(catalog: DataFrame) -> DataFrame:
    """Total, active and in-stock counts per store plus an overall row (store null)."""
    return catalog.rollup("store").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("active") == F.lit(True)).alias("active"),
        F.count_if(F.col("stock_status") == F.lit("in_stock")).alias("in_stock"))


def brand_profile(catalog: DataFrame, brands: DataFrame) -> DataFrame:
    """Per (brand, label): product, active, new and featured counts."""
    members = brand_membership(catalog, brands)
    return (members.groupBy(F.col("member_brand_id").alias("brand_id"), "store_type")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.count_if(F.col("active") == F.lit(True)).alias("active"),
                 F.count_if(F.col("new") == F.lit(True)).alias("new"),
                 F.count_if(F.col("featured") == F.lit(True)).alias("featured")))


def brand_active_counts(catalog: DataFrame, brands: DataFrame) -> DataFrame:
    """Every brand with its active product count across stores (by brand id only)."""
    counts = (catalog.filter((F.col("active") == F.lit(True)) & F.col("brand_id").isNotNull())
              .groupBy("brand_id").agg(F.count(F.lit(1)).alias("active_products")))
    return (brands.select(F.col("id").alias("brand_id"), "name")
            .join(counts, "brand_id", "left")
            .select("brand_id", "name",
                    F.coalesce("active_products", F.lit(0)).cast("bigint").alias("active_products")))


def match_collection_brands(collections: DataFrame, brands: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Fill a null brand_id of a collection when the collection name and a brand
    name both contain one of `patterns` (ignoring case); the lowest brand id wins.

    Brands are reduced to the lowest id per pattern, and collections are matched on
    the patterns that they contain. Blank patterns match nothing.
    """
    pats = F.array(*[F.lit(p.lower()) for p in patterns if p.strip()]).cast("array<string>")

    def tagged(df: DataFrame) -> DataFrame:
        return df.select("id", F.explode(F.filter(pats, lambda p: F.lower(F.col("name")).contains(p))).alias("_pattern"))

    lowest = tagged(brands).groupBy("_pattern").agg(F.min("id").alias("_bid"))
    found = (tagged(collections.filter(F.col("brand_id").isNull())).join(lowest, "_pattern")
             .groupBy("id").agg(F.min("_bid").alias("_matched")))
    return (collections.join(found, "id", "left")
            .withColumn("matched", F.col("brand_id").isNull() & F.col("_matched").isNotNull())
            .withColumn("brand_id", F.coalesce(F.col("brand_id"), F.col("_matched")))
            .drop("_matched"))


# Reference SQL (DuckDB, over the raw tables) for the catalog jobs.
CATALOG_CTE = """
WITH catalog AS (SELECT DISTINCT ON (store, id) *, id AS product_id FROM products)
"""

UNIFY_CATALOG_SQL = CATALOG_CTE + """
SELECT store, product_id, name, price, old_price, category_id, brand_id, brand, store_type, active,
       featured, new, _actiontype, stock_status, last_stock_update, created_at
FROM catalog
"""

LIVE_CATALOG_SQL = CATALOG_CTE + """
SELECT store, product_id, name, store_type FROM catalog
WHERE active AND store_type IS NOT NULL AND store_type <> 'deleted'
  AND (_actiontype IS NULL OR _actiontype NOT IN ('hardDelete', 'delete', 'permDelete'))
"""

FILTER_CATALOG_SQL = CATALOG_CTE + """
SELECT store, product_id, name, price FROM catalog
WHERE active AND category_id = 3 AND price BETWEEN 50.00 AND 150.00
"""

SEARCH_CATALOG_SQL = CATALOG_CTE + """
SELECT store, product_id, name, coalesce(lower(name) LIKE '%veste%', false) AS in_name FROM catalog
WHERE lower(name) LIKE '%veste%' OR lower(description) LIKE '%veste%'
"""

SITEMAP_FEED_SQL = CATALOG_CTE + """
SELECT CAST(row_number() OVER (ORDER BY store, product_id) AS INTEGER) AS position, store, product_id,
       CAST(product_id AS VARCHAR) AS id_text
FROM catalog ORDER BY store, product_id LIMIT 200
"""

ALL_BRAND_NAMES_SQL = """
SELECT name, bool_or(t) AS in_table FROM (
  SELECT brand AS name, false AS t FROM products WHERE brand IS NOT NULL
  UNION ALL SELECT name, true FROM brands) GROUP BY name
"""

BRAND_MEMBERS_CTE = CATALOG_CTE + """
, members AS (
  SELECT DISTINCT b.id AS brand_id, c.* FROM catalog c JOIN brands b
    ON c.brand_id = b.id
    OR lower(regexp_replace(c.brand, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(b.name, '^\\s+|\\s+$', '', 'g')))
"""

BRAND_PRODUCTS_SQL = BRAND_MEMBERS_CTE + """
SELECT m.brand_id, m.store, m.product_id, m.name FROM (SELECT DISTINCT ON (brand_id, store, product_id) * FROM members) m
"""

BRAND_PROFILE_SQL = BRAND_MEMBERS_CTE + """
SELECT brand_id, store_type, count(*) AS products, count(*) FILTER (WHERE active) AS active,
       count(*) FILTER (WHERE new) AS new, count(*) FILTER (WHERE featured) AS featured
FROM (SELECT DISTINCT ON (brand_id, store, product_id) * FROM members) GROUP BY brand_id, store_type
"""

BRAND_ACTIVE_COUNTS_SQL = CATALOG_CTE + """
SELECT b.id AS brand_id, b.name, count(c.product_id) AS active_products
FROM brands b LEFT JOIN catalog c ON c.brand_id = b.id AND c.active GROUP BY b.id, b.name
"""

STORE_STATS_SQL = CATALOG_CTE + """
SELECT s.store, count(c.product_id) FILTER (WHERE c.active) AS active_count,
       count(c.product_id) FILTER (WHERE c.active AND c.new) AS new_count
FROM (VALUES ('main'), ('sneakers'), ('kids')) s(store)
LEFT JOIN catalog c ON c.store = s.store AND (c.store <> 'main' OR c.store_type = 'adult')
GROUP BY s.store
"""

STORE_TYPE_STATS_SQL = CATALOG_CTE + """
, live AS (SELECT * FROM catalog WHERE store = 'main' AND active AND store_type IS NOT NULL
           AND store_type <> 'deleted'
           AND (_actiontype IS NULL OR _actiontype NOT IN ('hardDelete', 'delete', 'permDelete')))
, labels AS (SELECT store_type FROM live UNION SELECT * FROM (VALUES ('adult'), ('kids'), ('sneakers'), ('cpcompany')))
SELECT l.store_type, count(v.product_id) AS total, count(v.product_id) FILTER (WHERE v.new) AS new_count
FROM labels l LEFT JOIN live v ON v.store_type = l.store_type GROUP BY l.store_type
"""

CATALOG_HEALTH_SQL = CATALOG_CTE + """
SELECT store, count(*) AS total, count(*) FILTER (WHERE active) AS active,
       count(*) FILTER (WHERE stock_status = 'in_stock') AS in_stock
FROM catalog GROUP BY ROLLUP (store)
"""

BROWSE_CATALOG_SQL = CATALOG_CTE + """
, cand AS (SELECT * FROM catalog WHERE active AND ((store = 'main' AND store_type = 'adult')
                                                   OR store IN ('sneakers', 'kids')))
, ranked AS (SELECT row_number() OVER (ORDER BY price, store, product_id) AS position, store, product_id, name, price
             FROM cand)
SELECT position, store, product_id, name, price, (SELECT count(*) FROM cand) AS total_items,
       CAST(ceil((SELECT count(*) FROM cand) / 50.0) AS BIGINT) AS total_pages
FROM ranked WHERE position BETWEEN 51 AND 100
"""

PAGINATE_CATALOG_SQL = CATALOG_CTE + """
, live AS (SELECT store, product_id FROM catalog WHERE active AND store_type IS NOT NULL AND store_type <> 'deleted'
           AND (_actiontype IS NULL OR _actiontype NOT IN ('hardDelete', 'delete', 'permDelete')))
, ranked AS (SELECT store, product_id, row_number() OVER (ORDER BY store, product_id) AS position,
                    count(*) OVER () AS total_items FROM live)
SELECT store, product_id, position, CAST(ceil(position / 50.0) AS BIGINT) AS page, total_items,
       CAST(ceil(total_items / 50.0) AS BIGINT) AS total_pages,
       ceil(position / 50.0) < ceil(total_items / 50.0) AS has_next, ceil(position / 50.0) > 1 AS has_previous
FROM ranked
"""

RESOLVE_PRODUCTS_SQL = """
WITH refs AS (SELECT DISTINCT store AS hint, product_id FROM shop_requests
              WHERE kind = 'stock_update' AND product_id IS NOT NULL),
     k AS (SELECT DISTINCT store, id FROM products)
SELECT r.hint, r.product_id,
       CASE WHEN EXISTS (SELECT 1 FROM k WHERE k.store = r.hint AND k.id = r.product_id) THEN r.hint
            ELSE (SELECT k.store FROM k WHERE k.id = r.product_id
                  ORDER BY list_position(['corner', 'sneakers', 'kids', 'main'], k.store) LIMIT 1) END AS store
FROM refs r
"""

LIST_RECORDS_SQL = """
WITH rows AS (SELECT 'archives' AS list, CAST(NULL AS VARCHAR) AS store, id AS record_id, name, date, '' AS sort_name
              FROM editorial WHERE kind = 'archive' AND is_active
              UNION ALL SELECT 'brands', NULL, id, name, NULL, name FROM brands
              UNION ALL SELECT 'categories', NULL, id, name, NULL, name FROM categories
              UNION ALL SELECT 'products', store, id, name, NULL, name FROM (SELECT DISTINCT ON (store, id) * FROM products)
                        WHERE active AND ((store = 'main' AND store_type = 'adult') OR store IN ('sneakers', 'kids')))
SELECT list, row_number() OVER (PARTITION BY list ORDER BY date DESC NULLS LAST, sort_name COLLATE fr NULLS LAST, store, record_id) AS position,
       store, record_id, name
FROM rows
"""
