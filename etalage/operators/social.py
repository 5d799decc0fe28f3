"""Reviews and favourites: joins to the catalog, flags and insert checks.

A review or favourite points at ('corner', id) when is_corner_product is
true, else at ('main', id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etalage.functions.ranking import add_positions, time_bucket


def review_store() -> Column:
    return F.when(F.col("is_corner_product") == F.lit(True), F.lit("corner")).otherwise(F.lit("main"))


def review_product() -> Column:
    return F.when(F.col("is_corner_product") == F.lit(True), F.col("corner_product_id")) \
        .otherwise(F.col("product_id"))


def favorite_keyed(favorites: DataFrame) -> DataFrame:
    return favorites.withColumn("store", review_store())


def review_keyed(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("_pid", review_product()).withColumn("store", review_store()) \
        .drop("product_id").withColumnRenamed("_pid", "product_id")


def _newest_first(df: DataFrame, id_col: str) -> DataFrame:
    return add_positions(df, [F.col("created_at").desc_nulls_last(), F.col(id_col).desc()],
                         time_bucket(F.col("created_at"), descending=True), partition_cols=["user_id"])


def user_favorites(favorites: DataFrame, catalog: DataFrame) -> DataFrame:
    """Favourites with product name and price, numbered newest first per user."""
    fav = favorite_keyed(favorites).select(F.col("id").alias("favorite_id"), "user_id", "store",
                                           "product_id", "created_at")
    joined = fav.join(catalog.select("store", "product_id", "name", "price"), ["store", "product_id"])
    out = _newest_first(joined, "favorite_id")
    return out.select("favorite_id", "user_id", "store", "product_id", "name", "price",
                      F.col("position").cast("int").alias("position"))


def flag_favorites(reviews: DataFrame, favorites: DataFrame) -> DataFrame:
    """Each reviewed (user, product) pair with whether it is also a favourite."""
    pairs = (review_keyed(reviews).filter(F.col("product_id").isNotNull() & F.col("user_id").isNotNull())
             .select("user_id", "store", "product_id").distinct())
    favs = (favorite_keyed(favorites).select("user_id", "store", "product_id").distinct()
            .withColumn("_fav", F.lit(True)))
    return (pairs.join(favs, ["user_id", "store", "product_id"], "left")
            .select("user_id", "store", "product_id", F.coalesce("_fav", F.lit(False)).alias("is_favorite")))


def user_reviews(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reviews with product name, numbered newest first per user."""
    rv = review_keyed(reviews).select(F.col("id").alias("review_id"), "user_id", "store", "product_id",
                                      "rating", "comment", "created_at")
    joined = rv.join(catalog.select("store", "product_id", "name"), ["store", "product_id"])
    out = _newest_first(joined, "review_id")
    return out.select("review_id", "user_id", "store", "product_id", "name", "rating", "comment",
                      F.col("position").cast("int").alias("position"))


def insert_reviews(reviews: DataFrame, accounts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Review rows as insert requests: one accepted review per user and product.

    The first valid request per (user, product) in (created_at, id) order is
    found with a grouped min, which splits hot groups across map tasks.
    """
    req = review_keyed(reviews).select(F.col("id").alias("review_id"), "user_id", "store", "product_id",
                                       "created_at")
    users = accounts.select(F.col("id").alias("user_id"), F.lit(True).alias("_user"))
    prods = catalog.select("store", "product_id", F.lit(True).alias("_prod"))
    checked = req.join(users, "user_id", "left").join(prods, ["store", "product_id"], "left")
    valid = checked.filter(F.col("_user").isNotNull() & F.col("_prod").isNotNull())
    firsts = (valid.groupBy("user_id", "store", "product_id")
              .agg(F.min(F.struct(F.col("created_at").isNull(), "created_at", "review_id"))["review_id"]
                   .alias("_first")))
    marked = checked.join(firsts, ["user_id", "store", "product_id"], "left")
    outcome = (F.when(F.col("_user").isNull(), F.lit("no_user"))
               .when(F.col("_prod").isNull(), F.lit("no_product"))
               .when(F.col("_first") == F.col("review_id"), F.lit("accepted"))
               .otherwise(F.lit("duplicate")))
    return marked.select("review_id", "user_id", "store", "product_id", outcome.alias("outcome"))


# Reference SQL (DuckDB, over the raw tables) for the review and favourite jobs.
_CATALOG = "WITH catalog AS (SELECT DISTINCT ON (store, id) *, id AS product_id FROM products)"
_REVIEW_KEYS = """SELECT id AS review_id, user_id,
       CASE WHEN is_corner_product THEN 'corner' ELSE 'main' END AS store,
       CASE WHEN is_corner_product THEN corner_product_id ELSE product_id END AS product_id,
       rating, comment, created_at FROM reviews"""
_FAVORITE_KEYS = """SELECT id AS favorite_id, user_id,
       CASE WHEN is_corner_product THEN 'corner' ELSE 'main' END AS store, product_id, created_at FROM favorites"""

USER_FAVORITES_SQL = _CATALOG + f"""
, f AS ({_FAVORITE_KEYS})
SELECT f.favorite_id, f.user_id, f.store, f.product_id, c.name, c.price,
       CAST(row_number() OVER (PARTITION BY f.user_id ORDER BY f.created_at DESC NULLS LAST, f.favorite_id DESC)
            AS INTEGER) AS position
FROM f JOIN catalog c ON c.store = f.store AND c.product_id = f.product_id
"""

USER_REVIEWS_SQL = _CATALOG + f"""
, r AS ({_REVIEW_KEYS})
SELECT r.review_id, r.user_id, r.store, r.product_id, c.name, r.rating, r.comment,
       CAST(row_number() OVER (PARTITION BY r.user_id ORDER BY r.created_at DESC NULLS LAST, r.review_id DESC)
            AS INTEGER) AS position
FROM r JOIN catalog c ON c.store = r.store AND c.product_id = r.product_id
"""

FLAG_FAVORITES_SQL = f"""
WITH r AS ({_REVIEW_KEYS}), f AS ({_FAVORITE_KEYS}),
     pairs AS (SELECT DISTINCT user_id, store, product_id FROM r WHERE user_id IS NOT NULL AND product_id IS NOT NULL)
SELECT p.user_id, p.store, p.product_id,
       EXISTS (SELECT 1 FROM f WHERE f.user_id = p.user_id AND f.store = p.store AND f.product_id = p.product_id)
         AS is_favorite
FROM pairs p
"""

INSERT_REVIEWS_SQL = _CATALOG + f"""
, r AS ({_REVIEW_KEYS}),
  v AS (SELECT r.*, EXISTS (SELECT 1 FROM accounts a WHERE a.id = r.user_id) AS has_user,
               EXISTS (SELECT 1 FROM catalog c WHERE c.store = r.store AND c.product_id = r.product_id) AS has_product
        FROM r),
  ranked AS (SELECT v.*, CASE WHEN has_user AND has_product THEN row_number() OVER (
                 PARTITION BY has_user AND has_product, user_id, store, product_id
                 ORDER BY created_at NULLS LAST, review_id) END AS k FROM v)
SELECT review_id, user_id, store, product_id,
       CASE WHEN NOT has_user THEN 'no_user' WHEN NOT has_product THEN 'no_product'
            WHEN k = 1 THEN 'accepted' ELSE 'duplicate' END AS outcome
FROM ranked
"""
