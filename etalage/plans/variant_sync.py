"""Variant sync as one job: repair the JSON, explode it into variant rows for
products that have none, then rebuild every product's array from its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etalage.functions.columns import as_of_lit
from etalage.functions.ranking import add_positions, id_bucket
from etalage.session import checkpoint_dir
from etalage.operators.variants import (VARIANT_ROW_STORES, with_nested_variants, audit_variants, distinct_variant_rows,
                                        explode_variants, nest_variants, repair_variants)


def _stored(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def sync_variants(catalog: DataFrame, product_variants: DataFrame, as_of: str | None = None
                  ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Returns (per product: has_variants and variant count, written tables)."""
    audit = audit_variants(catalog)
    # Both are read by several later steps and written out; compute them once.
    repaired = _stored(repair_variants(catalog))
    exploded = explode_variants(repaired)
    rows = distinct_variant_rows(product_variants)
    active = rows.filter(F.col("active") == F.lit(True))
    with_rows = active.select("store", "product_id").distinct()
    need = (repaired.filter(F.col("store").isin(*VARIANT_ROW_STORES)).select("store", "product_id")
            .join(with_rows, ["store", "product_id"], "left_anti"))
    to_add = exploded.join(need, ["store", "product_id"], "left_semi")
    max_id = rows.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    store_rank = F.array_position(F.array(*[F.lit(s) for s in VARIANT_ROW_STORES]), F.col("store"))
    numbered = add_positions(to_add, [F.col("store"), F.col("product_id"), F.col("pos")],
                             store_rank * F.lit(1 << 40) + id_bucket(F.col("product_id")))
    now = as_of_lit(as_of)
    fresh = (numbered
             .select((max_id + F.col("position")).alias("id"), "store", "product_id",
                     F.col("size").alias("taille"), F.col("color").alias("couleur"), "stock",
                     F.lit(None).cast("decimal(10,2)").alias("price"), F.lit(True).alias("active"),
                     now.alias("created_at"), now.alias("updated_at")))
    new_rows = _stored(rows.select(*product_variants.columns).unionByName(fresh.select(*product_variants.columns)))
    nested = nest_variants(repaired, new_rows)
    active_counts = (new_rows.filter(F.col("active") == F.lit(True)).groupBy("store", "product_id")
                     .agg(F.count(F.lit(1)).alias("_rows")))
    main_counts = (exploded.filter(F.col("store") == "main").groupBy("store", "product_id")
                   .agg(F.count(F.lit(1)).alias("_elems")))
    result = (nested.join(active_counts, ["store", "product_id"], "left")
              .join(main_counts, ["store", "product_id"], "left")
              .select("store", "product_id", "has_variants",
                      F.when(F.col("store") == "main", F.coalesce("_elems", F.lit(0)))
                      .otherwise(F.coalesce("_rows", F.lit(0))).cast("bigint").alias("variant_count")))
    new_catalog = with_nested_variants(repaired, nested, new_rows)
    return result, {"catalog": new_catalog, "product_variants": new_rows, "audit": audit}
