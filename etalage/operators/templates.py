"""New products from templates: one per store reference, with shared fields and variants.

A template lists its references, or says how many products to make. In the second case
the references are generated from a brand prefix, a number and an index. The number is
the next one of that prefix that no product and no listed reference uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etalage.functions.columns import norm_name, strip_ws
from etalage.functions.ranking import add_positions, add_running_sums, id_bucket, time_bucket

TARGET_STORE = "main"
PREFIX_LETTERS = 3


def reference_key(reference: Column) -> Column:
    """References are the same if they differ only in case or outer white space."""
    return F.upper(strip_ws(reference))


def brand_prefix(brand: Column) -> Column:
    """First three plain letters of a brand, filled up with X; PRD for a brand without any."""
    letters = F.substring(F.regexp_replace(F.upper(F.coalesce(brand, F.lit(""))), "[^A-Z]", ""), 1, PREFIX_LETTERS)
    return F.when(letters == "", F.lit("PRD")).otherwise(F.rpad(letters, PREFIX_LETTERS, "X"))


def free_numbers(wanted: DataFrame, references: DataFrame) -> DataFrame:
    """`wanted` (id, created_at, prefix) with `number`: per prefix, in time order, the lowest numbers not in use.

    references holds one text column `key`. A number n is in use when some key reads
    PREFIX-n-INDEX. The k-th free number is k plus the used numbers that have fewer
    than k free ones below them, so both lists are counted along one scale instead of
    being searched number by number. Busy prefixes are numbered in several tasks.
    """
    parts = F.regexp_extract("key", r"^([A-Z]{3})-([0-9]{1,12})-[0-9]+$", 1), F.regexp_extract("key", r"^([A-Z]{3})-([0-9]{1,12})-[0-9]+$", 2)
    used = (references.select(parts[0].alias("prefix"), parts[1].try_cast("bigint").alias("number"))
            .filter("number > 0").distinct())
    below = add_positions(used, [F.col("number")], id_bucket(F.col("number")), ["prefix"])
    marks = below.select("prefix", (F.col("number") - F.col("position")).alias("at"), F.lit(1).alias("used"))
    turns = add_positions(wanted, [F.col("created_at"), F.col("id")], time_bucket(F.col("created_at"), 86400), ["prefix"], "at")
    scale = turns.withColumn("used", F.lit(0)).unionByName(marks, allowMissingColumns=True)
    counted = add_running_sums(scale, {"skipped": F.col("used")}, [F.col("at"), F.col("used")], id_bucket(F.col("at")), ["prefix"])
    return counted.filter("used = 0").select(*wanted.columns, (F.col("at") + F.col("skipped")).alias("number"))


def expand_references(templates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every reference that templates ask for: template_id, created_at, copy_index, store_reference, outcome.

    outcome is 'blank', 'taken' (a product has it), 'repeated' (an earlier template, or
    the same one, asked for it first) or 'created'. Generated references are always created.
    """
    held = catalog.select(reference_key(F.col("store_reference")).alias("key")).filter("key <> ''").distinct()
    listed = (templates.select(F.col("id").alias("template_id"), "created_at", F.posexplode("references").alias("_pos", "_ref"))
              .select("template_id", "created_at", (F.col("_pos") + 1).alias("copy_index"), strip_ws(F.col("_ref")).alias("store_reference"),
                      reference_key(F.col("_ref")).alias("key")))
    place = F.struct("created_at", "template_id", "copy_index")
    first = listed.groupBy("key").agg(F.min(place).alias("_first"))
    checked = (listed.join(first, "key", "left").join(held.withColumn("_held", F.lit(True)), "key", "left")
               .withColumn("outcome", F.when(F.coalesce("key", F.lit("")) == "", F.lit("blank")).when(F.col("_held"), F.lit("taken"))
                           .when(place != F.col("_first"), F.lit("repeated")).otherwise(F.lit("created"))))
    wanted = (templates.filter(F.col("references").isNull() & (F.col("copies") > 0))
              .select("id", "created_at", "copies", brand_prefix(F.col("brand")).alias("prefix")))
    numbered = free_numbers(wanted, held.unionByName(listed.select("key")))
    index = F.col("copy_index").cast("string")
    digits = F.col("number").cast("string")
    made = (numbered.withColumn("copy_index", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(F.col("id").alias("template_id"), "created_at", "copy_index",
                    F.concat_ws("-", "prefix", F.lpad(digits, F.greatest(F.length(digits), F.lit(5)), F.lit("0")),
                                F.lpad(index, F.greatest(F.length(index), F.lit(2)), F.lit("0"))).alias("store_reference"),
                    F.lit("created").alias("outcome")))
    return checked.select(*made.columns).unionByName(made)


def expand_products(templates: DataFrame, references: DataFrame, catalog: DataFrame, brands: DataFrame) -> DataFrame:
    """One new main-store product per created reference (see expand_references), with the template's fields.

    Ids follow the store's largest, in the order of template time, template and index.
    Templates without variants give products with an empty array. brand_id is the brand
    whose name equals the template's, case and outer white space aside.
    """
    known = brands.groupBy(norm_name(F.col("name")).alias("_brand")).agg(F.min("id").alias("brand_id"))
    fields = (templates.withColumn("_brand", norm_name(F.col("brand"))).join(known, "_brand", "left")
              .select(F.col("id").alias("template_id"), "name", "brand", "brand_id", "price", "category_id", "store_type",
                      F.coalesce("variants", F.lit("[]")).alias("variants")))
    last = catalog.filter(F.col("store") == TARGET_STORE).agg(F.coalesce(F.max("product_id"), F.lit(0))).scalar()
    created = references.filter(F.col("outcome") == "created")
    numbered = add_positions(created, [F.col("created_at"), F.col("template_id"), F.col("copy_index")],
                             time_bucket(F.col("created_at"), 86400))
    return (numbered.join(fields, "template_id")
            .select(F.lit(TARGET_STORE).alias("store"), (last + F.col("position")).alias("product_id"), "template_id", "copy_index",
                    "store_reference", F.col("store_reference").alias("sku"), "name", "brand", "brand_id", "price", "category_id",
                    "store_type", "variants", F.lit(True).alias("active"), "created_at"))
