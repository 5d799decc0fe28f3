"""Variant jobs: JSON variants to rows and back, audits, counts and images.

Products carry their variants as JSON text; the corner, sneakers and kids
stores also keep variant rows in product_variants (taille = size,
couleur = colour). All parsing is done with Spark's JSON functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from etalage.functions.variants import variant_elements

VARIANT_ROW_STORES = ("corner", "sneakers", "kids")


def explode_variants(catalog: DataFrame) -> DataFrame:
    """One row per object element of each product's variants JSON array."""
    return (catalog.select("store", "product_id", "name", "price",
                           F.explode(variant_elements(F.col("variants"))).alias("v"))
            .select("store", "product_id", "v.pos", "v.size", "v.color", "v.color_label",
                    "v.stock", "name", "price"))


def distinct_variant_rows(product_variants: DataFrame, active_only: bool = False) -> DataFrame:
    rows = product_variants.dropDuplicates(["id"])
    if active_only:
        rows = rows.filter(F.col("active") == F.lit(True))
    return rows


def list_product_variants(product_variants: DataFrame) -> DataFrame:
    """Active variant rows numbered per product by size, colour, id (binary text)."""
    rows = distinct_variant_rows(product_variants, active_only=True)
    w = Window.partitionBy("store", "product_id").orderBy("taille", "couleur", "id")
    return rows.select("id", "store", "product_id", F.row_number().over(w).cast("int").alias("pos"),
                       "taille", "couleur", "stock")


NESTED_VARIANT_TYPE = "array<struct<size:string,color:string,stock:int>>"


def nest_variants(catalog: DataFrame, product_variants: DataFrame) -> DataFrame:
    """Rebuild each product's variant array from its active variant rows.

    Products with rows get them ordered by (taille, couleur, id); products with
    none keep their parsed JSON elements in stored order.
    """
    rows = distinct_variant_rows(product_variants, active_only=True)
    from_rows = (rows.groupBy("store", "product_id")
                 .agg(F.array_sort(F.collect_list(F.struct(
                     F.col("taille").alias("k1"), F.col("couleur").alias("k2"),
                     F.col("id").alias("k3"), F.col("stock").alias("stock")))).alias("_sorted"))
                 .select("store", "product_id",
                         F.transform("_sorted", lambda x: F.struct(
                             x["k1"].alias("size"), x["k2"].alias("color"),
                             x["stock"].alias("stock"))).alias("_rows")))
    own = F.transform(F.coalesce(variant_elements(F.col("variants")),
                                 F.array().cast("array<" + "struct<pos:int,size:string,color:string,"
                                                "color_label:string,stock:int>>")),
                      lambda e: F.struct(e["size"].alias("size"), e["color"].alias("color"),
                                         e["stock"].alias("stock")))
    joined = catalog.select("store", "product_id", own.alias("_own")).join(
        from_rows, ["store", "product_id"], "left")
    return joined.select(
        "store", "product_id",
        F.coalesce(F.col("_rows"), F.col("_own")).cast(NESTED_VARIANT_TYPE).alias("variants"),
        F.when(F.col("_rows").isNotNull(), F.lit(True))
        .otherwise(F.size("_own") > 0).alias("has_variants"))


def with_nested_variants(catalog: DataFrame, nested: DataFrame, product_variants: DataFrame) -> DataFrame:
    """catalog with the nested arrays as JSON, nulls written out, and has_variants.

    Products without active variant rows keep their own JSON, with colour labels
    and whatever else it holds, unless it is not an array.
    """
    has_rows = (distinct_variant_rows(product_variants, active_only=True).select("store", "product_id").distinct()
                .withColumn("_has_rows", F.lit(True)))
    arrays = nested.select("store", "product_id", "has_variants",
                           F.to_json("variants", {"ignoreNullFields": "false"}).alias("_json"))
    own = F.col("_has_rows").isNull() & variant_elements(F.col("variants")).isNotNull()
    return (catalog.drop("has_variants").join(arrays, ["store", "product_id"]).join(has_rows, ["store", "product_id"], "left")
            .withColumn("variants", F.when(own, F.col("variants")).otherwise(F.col("_json"))).drop("_json", "_has_rows"))


def variant_stats(catalog: DataFrame, product_variants: DataFrame) -> DataFrame:
    """One row: products, products with variant rows, variant rows and their ratio."""
    products = catalog.filter(F.col("store").isin(*VARIANT_ROW_STORES)).select("store", "product_id")
    per_product = (distinct_variant_rows(product_variants)
                   .groupBy("store", "product_id").agg(F.count(F.lit(1)).alias("_n")))
    joined = products.join(per_product, ["store", "product_id"], "left")
    totals = joined.agg(F.count(F.lit(1)).alias("products"),
                        F.count_if(F.col("_n") > 0).alias("with_variants"),
                        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("variant_rows"))
    ratio = F.when(F.col("products") > 0,
                   (F.floor(F.col("variant_rows") * 100 / F.col("products")).cast("decimal(20,0)")
                    / F.lit(100)).cast("decimal(10,2)"))
    return totals.select("products", "with_variants", "variant_rows", ratio.alias("ratio"))


def variant_options(product_variants: DataFrame) -> DataFrame:
    """Sorted distinct colours and sizes of each product's active variant rows."""
    rows = distinct_variant_rows(product_variants, active_only=True)
    return rows.groupBy("store", "product_id").agg(
        F.array_sort(F.collect_set("couleur")).alias("colors"),
        F.array_sort(F.collect_set("taille")).alias("sizes"))


def top_variant_products(product_variants: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """The k products with the most variant rows, active or not."""
    counts = (distinct_variant_rows(product_variants).groupBy("store", "product_id")
              .agg(F.count(F.lit(1)).alias("variant_count")))
    order = [F.col("variant_count").desc(), F.col("store").asc(), F.col("product_id").asc()]
    top = counts.orderBy(*order).limit(k)
    named = top.join(catalog.select("store", "product_id", "name"), ["store", "product_id"], "left")
    return named.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                        "store", "product_id", "name", "variant_count")


def _has_keys(keys: Column, *names: str) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.coalesce(F.array_contains(keys, F.lit(n)), F.lit(False))
    return cond


def _rename_french_keys(text: Column) -> Column:
    renamed = F.regexp_replace(text, r'"taille"(\s*):', '"size"$1:')
    return F.regexp_replace(renamed, r'"couleur"(\s*):', '"color"$1:')


def audit_variants(catalog: DataFrame) -> DataFrame:
    """Products whose variants JSON is malformed, with the problem and a repair.

    not_json: unparseable; not_array: valid JSON but neither null nor an array;
    no_complete_element: a non-empty array with no element holding all of
    size/color/stock or all of taille/couleur/stock; french_keys: complete
    elements use only the French keys, repaired by renaming them.
    """
    raw = F.col("variants")
    parsed = F.try_parse_json(raw)
    kind = F.schema_of_variant(parsed)
    elems = F.coalesce(F.from_json(raw, "array<string>"), F.array().cast("array<string>"))
    keys_of = lambda e: F.json_object_keys(e)
    english = lambda e: _has_keys(keys_of(e), "size", "color", "stock")
    french = lambda e: _has_keys(keys_of(e), "taille", "couleur", "stock")
    is_array = F.coalesce(kind.startswith("ARRAY"), F.lit(False))
    any_complete = F.exists(elems, lambda e: english(e) | french(e))
    any_english = F.exists(elems, english)
    problem = (F.when(raw.isNull(), F.lit(None))
               .when(parsed.isNull(), F.lit("not_json"))
               .when(F.is_variant_null(parsed), F.lit(None))
               .when(~is_array, F.lit("not_array"))
               .when((F.json_array_length(raw) > 0) & ~any_complete, F.lit("no_complete_element"))
               .when(any_complete & ~any_english, F.lit("french_keys")))
    repaired = (F.when(F.col("problem").isin("not_json", "not_array", "no_complete_element"), F.lit("[]"))
                .when(F.col("problem") == "french_keys", _rename_french_keys(raw))
                .otherwise(raw))
    return (catalog.select("store", "product_id", "variants", problem.alias("problem"))
            .filter(F.col("problem").isNotNull())
            .select("store", "product_id", "problem", repaired.alias("repaired")))


def repair_variants(catalog: DataFrame) -> DataFrame:
    """The catalog with each audited product's variants replaced by its repair."""
    fixes = audit_variants(catalog).select("store", "product_id", "repaired")
    return (catalog.join(fixes, ["store", "product_id"], "left")
            .withColumn("variants", F.coalesce(F.col("repaired"), F.col("variants")))
            .drop("repaired"))


def normalize_images(catalog: DataFrame, host: str = "https://img.cdn-shop.test/") -> DataFrame:
    """CDN-only image lists, a CDN main image, and asset ids from file names."""
    h = F.lit(host)
    cdn = F.filter(F.coalesce(F.col("images"), F.array().cast("array<string>")),
                   lambda x: F.coalesce(x.startswith(h), F.lit(False)))
    main = F.when(F.coalesce(F.col("image_url").startswith(h), F.lit(False)), F.col("image_url")) \
        .otherwise(F.get(F.col("cdn_images"), 0))
    asset = lambda x: F.regexp_replace(F.substring_index(x, "/", -1), r"\.[^.]*$", "")
    return (catalog.select("store", "product_id", "image_url", cdn.alias("cdn_images"))
            .select("store", "product_id", main.alias("main_image"), "cdn_images",
                    F.transform("cdn_images", asset).alias("asset_ids")))


# Reference SQL (DuckDB, over the raw tables) for the variant jobs.
_CATALOG = "WITH catalog AS (SELECT DISTINCT ON (store, id) *, id AS product_id FROM products)"

EXPLODE_VARIANTS_SQL = _CATALOG + """
, arr AS (SELECT store, product_id, name, price, variants
          FROM (SELECT * REPLACE (TRY_CAST(variants AS JSON) AS variants) FROM catalog) WHERE json_type(variants) = 'ARRAY'),
  el AS (SELECT store, product_id, name, price, p.pos, json_extract(variants, '$[' || p.pos || ']') AS e
         FROM arr, LATERAL (SELECT unnest(range(CAST(json_array_length(variants) AS BIGINT))) AS pos) p)
SELECT store, product_id, CAST(pos AS INTEGER) AS pos,
       regexp_replace(coalesce(json_extract_string(e, '$.size'), json_extract_string(e, '$.taille')), '^\\s+|\\s+$', '', 'g') AS size,
       regexp_replace(coalesce(json_extract_string(e, '$.color'), json_extract_string(e, '$.couleur')), '^\\s+|\\s+$', '', 'g') AS color,
       regexp_replace(json_extract_string(e, '$.colorLabel'), '^\\s+|\\s+$', '', 'g') AS color_label,
       CASE WHEN json_type(e, '$.stock') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.stock') AS INTEGER)
            WHEN json_type(e, '$.stock') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.stock'), '[0-9]+')
            THEN TRY_CAST(json_extract_string(e, '$.stock') AS INTEGER) END AS stock,
       name, price
FROM el WHERE json_type(e) = 'OBJECT'
"""

LIST_PRODUCT_VARIANTS_SQL = """
SELECT id, store, product_id,
       CAST(row_number() OVER (PARTITION BY store, product_id ORDER BY taille, couleur, id) AS INTEGER) AS pos,
       taille, couleur, stock
FROM (SELECT DISTINCT ON (id) * FROM product_variants) WHERE active
"""

VARIANT_OPTIONS_SQL = """
SELECT store, product_id, list_sort(list_distinct(list(couleur))) AS colors,
       list_sort(list_distinct(list(taille))) AS sizes
FROM (SELECT DISTINCT ON (id) * FROM product_variants) WHERE active GROUP BY store, product_id
"""

TOP_VARIANT_PRODUCTS_SQL = _CATALOG + """
, counts AS (SELECT store, product_id, count(*) AS variant_count
             FROM (SELECT DISTINCT ON (id) * FROM product_variants) GROUP BY store, product_id),
  top AS (SELECT * FROM counts ORDER BY variant_count DESC, store, product_id LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY variant_count DESC, t.store, t.product_id) AS INTEGER) AS rank,
       t.store, t.product_id, c.name, t.variant_count
FROM top t LEFT JOIN catalog c ON c.store = t.store AND c.product_id = t.product_id
"""

VARIANT_STATS_SQL = _CATALOG + """
, p AS (SELECT store, product_id FROM catalog WHERE store IN ('corner', 'sneakers', 'kids')),
  v AS (SELECT store, product_id, count(*) AS n FROM (SELECT DISTINCT ON (id) * FROM product_variants)
        GROUP BY store, product_id),
  t AS (SELECT count(*) AS products, count(v.n) AS with_variants, coalesce(sum(v.n), 0) AS variant_rows
        FROM p LEFT JOIN v USING (store, product_id))
SELECT products, with_variants, CAST(variant_rows AS BIGINT) AS variant_rows,
       CASE WHEN products > 0 THEN CAST(floor(variant_rows * 100 / products) / 100 AS DECIMAL(10,2)) END AS ratio
FROM t
"""

NORMALIZE_IMAGES_SQL = _CATALOG + """
, c AS (SELECT store, product_id, image_url,
               list_filter(coalesce(images, []), lambda x: starts_with(x, 'https://img.cdn-shop.test/')) AS cdn_images
        FROM catalog)
SELECT store, product_id,
       CASE WHEN starts_with(image_url, 'https://img.cdn-shop.test/') THEN image_url ELSE cdn_images[1] END AS main_image,
       cdn_images,
       list_transform(cdn_images, lambda x: regexp_replace(regexp_extract(x, '[^/]*$'), '\\.[^.]*$', '')) AS asset_ids
FROM c
"""

NEST_VARIANTS_SQL = EXPLODE_VARIANTS_SQL.replace("\nSELECT store, product_id, CAST(pos AS INTEGER)",
                                                 "\n, ex AS (SELECT store, product_id, CAST(pos AS INTEGER)", 1) + """),
  own AS (SELECT store, product_id, list({'size': size, 'color': color, 'stock': stock} ORDER BY pos) AS arr
          FROM ex GROUP BY store, product_id),
  vr AS (SELECT store, product_id, list({'size': taille, 'color': couleur, 'stock': stock} ORDER BY taille, couleur, id)
           AS arr
         FROM (SELECT DISTINCT ON (id) * FROM product_variants) WHERE active GROUP BY store, product_id)
SELECT c.store, c.product_id, coalesce(vr.arr, own.arr, []) AS variants,
       CASE WHEN vr.arr IS NOT NULL THEN true ELSE coalesce(len(own.arr), 0) > 0 END AS has_variants
FROM catalog c LEFT JOIN vr USING (store, product_id) LEFT JOIN own USING (store, product_id)
"""
