"""Payment-provider catalog sync as change tables.

The shop exports its sellable products (the feed); a diff against the
provider's current objects says what to create, update, keep or replace.
Applying the change tables and diffing again gives only 'keep'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etalage.functions.columns import cents
from etalage.operators.variants import explode_variants

FEED_IMAGE_LIMIT = 8


def feed_condition():
    """Products the provider sells: active corner products and priced main products."""
    return (((F.col("store") == "corner") & (F.col("active") == F.lit(True)))
            | ((F.col("store") == "main") & (F.col("price") > 0)))


def provider_feed(catalog: DataFrame, brands: DataFrame, categories: DataFrame) -> DataFrame:
    """Active corner products and priced main products, keyed '<store>_<id>'."""
    rows = catalog.filter(feed_condition())
    b = brands.select(F.col("id").alias("brand_id"), F.col("name").alias("_brand_name"))
    c = categories.select(F.col("id").alias("category_id"), F.col("name").alias("_category"))
    j = rows.join(b, "brand_id", "left").join(c, "category_id", "left")
    corner = F.col("store") == "corner"
    collection = (F.when(F.col("new") == F.lit(True), F.lit("new"))
                  .when(F.col("featured") == F.lit(True), F.lit("featured"))
                  .when(corner & F.coalesce(F.col("old_price") > F.col("price"), F.lit(False)), F.lit("promotion"))
                  .when(corner, F.lit("corner")).otherwise(F.lit("standard")))
    images = F.when(F.col("image_url").isNotNull(), F.array(F.col("image_url"))).otherwise(
        F.coalesce(F.slice(F.col("images"), 1, FEED_IMAGE_LIMIT), F.array().cast("array<string>")))
    entries = F.array(
        F.struct(F.lit("store").alias("key"), F.col("store").alias("value")),
        F.struct(F.lit("product_id").alias("key"), F.col("product_id").cast("string").alias("value")),
        F.struct(F.lit("brand").alias("key"), F.coalesce("_brand_name", "brand").alias("value")),
        F.struct(F.lit("category").alias("key"), F.col("_category").alias("value")))
    metadata = F.map_from_entries(F.filter(entries, lambda e: e["value"].isNotNull()))
    return j.select(F.concat_ws("_", "store", F.col("product_id").cast("string")).alias("feed_key"),
                    "store", "product_id", "name", cents(F.col("price")).alias("price_cents"),
                    collection.alias("collection"), images.alias("images"), metadata.alias("metadata"),
                    "variants")


FEED_COLUMNS = ("feed_key", "store", "product_id", "name", "price_cents", "collection", "images", "metadata")


def diff_products(feed: DataFrame, remote: DataFrame, reset: bool = False) -> DataFrame:
    """Per feed_key: create when the provider lacks it, update when name,
    price, collection or images differ, else keep. reset archives every remote
    product first, so everything is created."""
    if reset:
        return feed.select("feed_key", F.lit("create").alias("action"))
    r = remote.select("feed_key", F.struct("name", "price_cents", "collection", "images").alias("_remote"))
    mine = F.struct("name", "price_cents", "collection", "images")
    return (feed.join(r, "feed_key", "left")
            .select("feed_key", F.when(F.col("_remote").isNull(), F.lit("create"))
                    .when(~mine.eqNullSafe(F.col("_remote")), F.lit("update")).otherwise(F.lit("keep"))
                    .alias("action")))


def feed_prices(feed: DataFrame) -> DataFrame:
    """One price row per variant element of each feed product, or a base row."""
    elems = (explode_variants(feed.select("store", "product_id", "name", F.lit(None).cast("decimal(10,2)")
                                          .alias("price"), "variants"))
             .select("store", "product_id", "pos"))
    per = (feed.select("feed_key", "store", "product_id", "price_cents")
           .join(elems, ["store", "product_id"], "left"))
    return per.select(F.concat(F.col("feed_key"), F.lit(":"),
                               F.coalesce(F.col("pos").cast("string"), F.lit("base"))).alias("price_key"),
                      "feed_key", F.col("price_cents").alias("cents"), "product_id")


def diff_prices(prices: DataFrame, remote_prices: DataFrame) -> DataFrame:
    """create when the price is unknown to the provider, keep when the cents
    agree, else replace (deactivate the old price, create the new)."""
    r = remote_prices.select("price_key", F.col("cents").alias("_remote_cents"))
    return (prices.join(r, "price_key", "left")
            .select("price_key", "feed_key", "cents",
                    F.when(F.col("_remote_cents").isNull(), F.lit("create"))
                    .when(F.col("_remote_cents") == F.col("cents"), F.lit("keep")).otherwise(F.lit("replace"))
                    .alias("action")))


def coupons(codes: DataFrame) -> DataFrame:
    """Active discount codes as provider coupons."""
    return codes.filter(F.col("active") == F.lit(True)).select(
        F.col("id").alias("code_id"), "code",
        F.when(F.col("type") == "percentage", F.col("value").cast("decimal(10,2)")).alias("percent_off"),
        F.when(F.col("type") == "fixed", cents(F.col("value"))).alias("amount_off_cents"))


def diff_coupons(codes: DataFrame, remote_coupons: DataFrame) -> DataFrame:
    mine = coupons(codes)
    r = remote_coupons.select("code", F.struct("percent_off", "amount_off_cents").alias("_remote"))
    return (mine.join(r, "code", "left")
            .select("code_id", "code", "percent_off", "amount_off_cents",
                    F.when(F.col("_remote").isNull(), F.lit("create"))
                    .when(~F.struct("percent_off", "amount_off_cents").eqNullSafe(F.col("_remote")),
                          F.lit("update")).otherwise(F.lit("keep")).alias("action")))


def apply_product_changes(remote: DataFrame, feed: DataFrame, changes: DataFrame) -> DataFrame:
    """The provider's products after create and update changes."""
    todo = changes.filter(F.col("action").isin("create", "update")).select("feed_key")
    fresh = feed.join(todo, "feed_key", "left_semi").select(*remote.columns)
    return remote.join(todo, "feed_key", "left_anti").unionByName(fresh)


def apply_price_changes(remote_prices: DataFrame, changes: DataFrame) -> DataFrame:
    todo = changes.filter(F.col("action").isin("create", "replace"))
    return (remote_prices.join(todo.select("price_key"), "price_key", "left_anti")
            .unionByName(todo.select("price_key", "cents")))


def apply_coupon_changes(remote_coupons: DataFrame, changes: DataFrame) -> DataFrame:
    todo = changes.filter(F.col("action").isin("create", "update"))
    return (remote_coupons.join(todo.select("code"), "code", "left_anti")
            .unionByName(todo.select("code", "percent_off", "amount_off_cents")))


def sync_summary(products: DataFrame, prices: DataFrame, coupon_changes: DataFrame) -> DataFrame:
    """Count of changes per (object, action)."""
    parts = [products.select(F.lit("product").alias("object"), "action"),
             prices.select(F.lit("price").alias("object"), "action"),
             coupon_changes.select(F.lit("coupon").alias("object"), "action")]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.groupBy("object", "action").agg(F.count(F.lit(1)).alias("count"))


# Reference SQL (DuckDB, over the raw tables) for the feed.
PROVIDER_FEED_SQL = """
WITH catalog AS (SELECT DISTINCT ON (store, id) *, id AS product_id FROM products)
SELECT c.store || '_' || CAST(c.product_id AS VARCHAR) AS feed_key, c.store, c.product_id, c.name,
       CAST(c.price * 100 AS BIGINT) AS price_cents,
       CASE WHEN c.new THEN 'new' WHEN c.featured THEN 'featured'
            WHEN c.store = 'corner' AND coalesce(c.old_price > c.price, false) THEN 'promotion'
            WHEN c.store = 'corner' THEN 'corner' ELSE 'standard' END AS collection,
       CASE WHEN c.image_url IS NOT NULL THEN [c.image_url] ELSE coalesce(c.images[1:8], []) END AS images,
       map_from_entries(list_filter([{'key': 'store', 'value': c.store},
                                     {'key': 'product_id', 'value': CAST(c.product_id AS VARCHAR)},
                                     {'key': 'brand', 'value': coalesce(b.name, c.brand)},
                                     {'key': 'category', 'value': g.name}], lambda e: e.value IS NOT NULL)) AS metadata
FROM catalog c LEFT JOIN brands b ON b.id = c.brand_id LEFT JOIN categories g ON g.id = c.category_id
WHERE (c.store = 'corner' AND c.active) OR (c.store = 'main' AND c.price > 0)
"""
