"""Catalog maintenance as batch jobs: lifecycle, deletions, bulk edits,
repricing, variant replacement, the store split, validation and repairs.

Jobs return the rows they change plus the new tables; nothing is updated in
place, callers write new versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etalage.functions.columns import as_of_lit, strip_ws
from etalage.functions.ranking import add_positions, id_bucket
from etalage.operators.catalog import KNOWN_STORE_TYPES, brand_membership
from etalage.operators.orders import line_product_id, line_store
from etalage.operators.variants import (EXPLODE_VARIANTS_SQL, VARIANT_ROW_STORES, distinct_variant_rows,
                                        explode_variants)

# Placeholder logo used when a brand name gives no usable file name.
PLACEHOLDER_LOGO = "/brands/placeholder.png"


def ordered_keys(lines: DataFrame) -> DataFrame:
    """Distinct (store, product_id) named by any order line."""
    return (lines.select(line_store().alias("store"), line_product_id().alias("product_id"))
            .filter(F.col("store").isNotNull()).distinct())


def archive_seasonal(catalog: DataFrame, as_of: str | None = None) -> DataFrame:
    """Seasonal sneakers products untouched for six months, archived at as_of."""
    now = as_of_lit(as_of)
    stale = ((F.col("store") == "sneakers") & (F.col("stock_status") == "seasonal")
             & F.coalesce(F.col("last_stock_update") < now - F.expr("INTERVAL 6 MONTHS"), F.lit(False)))
    return catalog.filter(stale).select("store", "product_id", F.lit("archived").alias("stock_status"),
                                        now.alias("last_stock_update"))


def apply_archive(catalog: DataFrame, archived: DataFrame) -> DataFrame:
    a = archived.select("store", "product_id", F.col("stock_status").alias("_ss"),
                        F.col("last_stock_update").alias("_lsu"))
    return (catalog.join(a, ["store", "product_id"], "left")
            .withColumn("stock_status", F.coalesce("_ss", "stock_status"))
            .withColumn("last_stock_update", F.coalesce("_lsu", "last_stock_update"))
            .drop("_ss", "_lsu").select(*catalog.columns))


def purge_stale_products(catalog: DataFrame, lines: DataFrame, as_of: str | None = None) -> DataFrame:
    """Inactive, archived, never-ordered products idle for twelve months."""
    now = as_of_lit(as_of)
    idle = F.col("last_stock_update").isNull() | (F.col("last_stock_update") < now - F.expr("INTERVAL 12 MONTHS"))
    cands = catalog.filter((F.col("active") == F.lit(False)) & (F.col("stock_status") == "archived") & idle)
    return cands.join(ordered_keys(lines), ["store", "product_id"], "left_anti").select("store", "product_id")


def lifecycle_cleanup(catalog: DataFrame, lines: DataFrame, as_of: str | None = None
                      ) -> tuple[DataFrame, DataFrame]:
    """Archive stale seasonal sneakers, then purge on the archived catalog.

    Returns (affected products with their action, cleaned catalog).
    """
    archived = archive_seasonal(catalog, as_of)
    step1 = apply_archive(catalog, archived)
    purged = purge_stale_products(step1, lines, as_of)
    cleaned = step1.join(purged, ["store", "product_id"], "left_anti")
    actions = (archived.select("store", "product_id", F.lit("archived").alias("action"))
               .unionByName(purged.select("store", "product_id", F.lit("purged").alias("action"))))
    return actions, cleaned


def deletion_plan(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Blocked, soft-deleted or deleted, for each product marked for deletion."""
    req = catalog.filter(((F.col("store") == "corner") & F.col("_actiontype").isin("delete", "hardDelete"))
                         | ((F.col("store") == "main") & (F.col("store_type") == "deleted")))
    ordered = ordered_keys(lines).withColumn("_ordered", F.lit(True))
    j = req.select("store", "product_id").join(ordered, ["store", "product_id"], "left")
    is_ordered = F.coalesce(F.col("_ordered"), F.lit(False))
    decision = (F.when(is_ordered & (F.col("store") == "main"), F.lit("blocked"))
                .when(is_ordered & (F.col("store") == "corner"), F.lit("soft_delete")).otherwise(F.lit("delete")))
    return j.select("store", "product_id", is_ordered.alias("ordered"), decision.alias("decision"))


def _review_key(df: DataFrame, corner_col: str) -> DataFrame:
    corner = F.col("is_corner_product") == F.lit(True)
    return (df.withColumn("_store", F.when(corner, F.lit("corner")).otherwise(F.lit("main")))
            .withColumn("_pid", F.when(corner, F.col(corner_col)).otherwise(F.col("product_id"))))


def cascade_delete(products: DataFrame, catalog: DataFrame, product_variants: DataFrame, lines: DataFrame,
                   reviews: DataFrame, favorites: DataFrame, brand_id: int = 7
                   ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Remove one brand's products and every row depending on them.

    Returns (deleted and remaining counts per table, remaining tables).
    """
    roots = (catalog.filter(F.col("brand_id") == F.lit(brand_id))
             .select(F.col("store").alias("_store"), F.col("product_id").alias("_pid")).distinct())
    keyed = {
        "products": products.withColumn("_store", F.col("store")).withColumn("_pid", F.col("id")),
        "product_variants": product_variants.withColumn("_store", F.col("store"))
        .withColumn("_pid", F.col("product_id")),
        "order_lines": lines.withColumn("_store", line_store()).withColumn("_pid", line_product_id()),
        "reviews": _review_key(reviews, "corner_product_id"),
        "favorites": _review_key(favorites, "product_id"),
    }
    counts, remaining = None, {}
    for name, df in keyed.items():
        hit = df.join(roots.withColumn("_hit", F.lit(True)), ["_store", "_pid"], "left")
        c = hit.agg(F.count_if(F.col("_hit").isNotNull()).alias("deleted"),
                    F.count_if(F.col("_hit").isNull()).alias("remaining")).select(
            F.lit(name).alias("table_name"), F.col("deleted").cast("bigint"), F.col("remaining").cast("bigint"))
        counts = c if counts is None else counts.unionByName(c)
        cols = [x for x in df.columns if x not in ("_store", "_pid")]
        remaining[name] = hit.filter(F.col("_hit").isNull()).select(*cols)
    return counts, remaining


def bulk_update_brand(catalog: DataFrame, brands: DataFrame, brand_id: int = 7,
                      featured: bool = True) -> tuple[DataFrame, DataFrame]:
    """Set featured on every product of a brand. Returns (changes, catalog)."""
    members = (brand_membership(catalog, brands).filter(F.col("member_brand_id") == F.lit(brand_id))
               .select("store", "product_id", F.col("featured").alias("featured_before")).distinct())
    changes = members.withColumn("featured", F.lit(featured))
    updated = (catalog.join(changes.select("store", "product_id", F.col("featured").alias("_f")),
                            ["store", "product_id"], "left")
               .withColumn("featured", F.coalesce("_f", "featured")).drop("_f").select(*catalog.columns))
    return changes, updated


def reprice(catalog: DataFrame, brands: DataFrame, product_variants: DataFrame, brand_id: int = 7,
            percent: str | float = 10) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Change a brand's prices by percent (decimal arithmetic, rounded half away
    from zero to cents) and copy them to variant rows.

    Returns (changes, repriced catalog, updated variant rows).
    """
    factor = F.lit(1) + F.lit(str(percent)).cast("decimal(10,4)") / F.lit(100)
    members = (brand_membership(catalog, brands).filter(F.col("member_brand_id") == F.lit(brand_id))
               .select("store", "product_id", "price").distinct())
    priced = members.withColumn("new_price", F.round(F.col("price") * factor, 2).cast("decimal(10,2)"))
    rows = distinct_variant_rows(product_variants)
    per = rows.groupBy("store", "product_id").agg(F.count(F.lit(1)).alias("variant_rows"))
    changes = (priced.join(per, ["store", "product_id"], "left")
               .select("store", "product_id", "price", "new_price",
                       F.coalesce("variant_rows", F.lit(0)).cast("bigint").alias("variant_rows")))
    np_ = changes.select("store", "product_id", F.col("new_price").alias("_np"))
    new_catalog = (catalog.join(np_, ["store", "product_id"], "left")
                   .withColumn("price", F.coalesce("_np", "price")).drop("_np").select(*catalog.columns))
    new_rows = (rows.join(np_, ["store", "product_id"])
                .withColumn("price", F.col("_np")).drop("_np").select(*product_variants.columns))
    return changes, new_catalog, new_rows


def replace_variants(catalog: DataFrame, product_variants: DataFrame, as_of: str | None = None
                     ) -> tuple[DataFrame, DataFrame]:
    """Replace variant rows of corner, sneakers and kids products by their JSON set.

    Returns (per-product counts, new variant rows table). New rows get ids
    after the current largest id, in (store, product_id, pos) order.
    """
    exploded = explode_variants(catalog.filter(F.col("store").isin(*VARIANT_ROW_STORES)))
    targets = exploded.select("store", "product_id").distinct()
    rows = distinct_variant_rows(product_variants)
    old = rows.groupBy("store", "product_id").agg(F.count(F.lit(1)).alias("_old"))
    added = exploded.groupBy("store", "product_id").agg(F.count(F.lit(1)).alias("added"))
    counts = (targets.join(old, ["store", "product_id"], "left").join(added, ["store", "product_id"])
              .select("store", "product_id", F.coalesce("_old", F.lit(0)).cast("bigint").alias("deactivated"),
                      F.col("added").cast("bigint")))
    max_id = rows.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    store_rank = F.array_position(F.array(*[F.lit(s) for s in VARIANT_ROW_STORES]), F.col("store"))
    numbered = add_positions(exploded, [F.col("store"), F.col("product_id"), F.col("pos")],
                             store_rank * F.lit(1 << 40) + id_bucket(F.col("product_id")))
    now = as_of_lit(as_of)
    fresh = (numbered
             .select((max_id + F.col("position")).alias("id"), "store", "product_id",
                     F.col("size").alias("taille"), F.col("color").alias("couleur"), "stock",
                     F.lit(None).cast("decimal(10,2)").alias("price"), F.lit(True).alias("active"),
                     now.alias("created_at"), now.alias("updated_at")))
    retired = (rows.join(targets, ["store", "product_id"], "left_semi")
               .withColumn("active", F.lit(False)).withColumn("updated_at", now))
    untouched = rows.join(targets, ["store", "product_id"], "left_anti")
    cols = product_variants.columns
    new_table = untouched.select(*cols).unionByName(retired.select(*cols)).unionByName(fresh.select(*cols))
    return counts, new_table


SPLIT_TARGETS = ("sneakers", "kids")


def split_candidates(catalog: DataFrame) -> DataFrame:
    """Active main products labelled for another store, with target_store and status moved or conflict (id taken)."""
    cands = catalog.filter((F.col("store") == "main") & (F.col("active") == F.lit(True))
                           & F.col("store_type").isin(*SPLIT_TARGETS))
    held = catalog.select(F.col("store").alias("target_store"), "product_id", F.lit(True).alias("_held"))
    return (cands.withColumn("target_store", F.col("store_type"))
            .join(held, ["target_store", "product_id"], "left")
            .withColumn("status", F.when(F.col("_held"), F.lit("conflict")).otherwise(F.lit("moved"))))


def split_catalog(catalog: DataFrame, lines: DataFrame, reviews: DataFrame, favorites: DataFrame
                  ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Move active main products labelled sneakers or kids to their own store.

    Returns (one row per candidate, new tables: catalog, order_lines, reviews,
    favorites, lineage).
    """
    c = split_candidates(catalog)
    moved = c.filter(F.col("status") == "moved").select("product_id", "target_store")

    def per_id(df: DataFrame, cond: Column, name: str) -> DataFrame:
        return (df.filter(cond & F.col("product_id").isNotNull()).groupBy("product_id")
                .agg(F.count(F.lit(1)).alias(name)))

    not_corner = ~F.coalesce(F.col("is_corner_product"), F.lit(False))
    counts = (moved.join(per_id(lines, F.lit(True), "lines"), "product_id", "left")
              .join(per_id(reviews, not_corner, "reviews"), "product_id", "left")
              .join(per_id(favorites, not_corner, "favorites"), "product_id", "left"))
    result = (c.select("product_id", "target_store", "status")
              .join(counts.drop("target_store"), "product_id", "left")
              .select("product_id", "target_store", "status",
                      *[F.when(F.col("status") == "moved", F.coalesce(n, F.lit(0))).otherwise(F.lit(0))
                        .cast("bigint").alias(n) for n in ("lines", "reviews", "favorites")]))
    mv = moved.withColumnRenamed("target_store", "_to")
    copies = (catalog.filter(F.col("store") == "main").join(mv, "product_id")
              .withColumn("store", F.col("_to")).drop("_to"))
    originals = (catalog.join(mv.withColumn("store", F.lit("main")), ["store", "product_id"], "left")
                 .withColumn("active", F.when(F.col("_to").isNotNull(), F.lit(False)).otherwise(F.col("active")))
                 .drop("_to"))
    new_catalog = originals.select(*catalog.columns).unionByName(copies.select(*catalog.columns))
    ln = lines.join(mv, "product_id", "left")
    new_lines = (ln.withColumn("sneakers_product_id", F.when(F.col("_to") == "sneakers", F.col("product_id"))
                               .otherwise(F.col("sneakers_product_id")))
                 .withColumn("kids_product_id", F.when(F.col("_to") == "kids", F.col("product_id"))
                             .otherwise(F.col("kids_product_id")))
                 .withColumn("product_id", F.when(F.col("_to").isNotNull(), F.lit(None).cast("bigint"))
                             .otherwise(F.col("product_id")))
                 .select(*lines.columns))

    def repoint(df: DataFrame) -> DataFrame:
        j = df.join(mv, (df["product_id"] == mv["product_id"]) & not_corner, "left").drop(mv["product_id"])
        return j.withColumn("store", F.coalesce(F.col("_to"), F.when(F.col("is_corner_product") == F.lit(True),
                                                                       F.lit("corner")).otherwise(F.lit("main")))) \
            .drop("_to")

    lineage = moved.select(F.col("product_id").alias("original_id"), F.lit("main").alias("original_store"),
                           F.col("target_store").alias("new_table"))
    return result, {"catalog": new_catalog, "order_lines": new_lines, "reviews": repoint(reviews),
                    "favorites": repoint(favorites), "lineage": lineage}


def split_variants(catalog: DataFrame, product_variants: DataFrame, as_of: str | None = None
                   ) -> tuple[DataFrame, DataFrame]:
    """Variant rows in the new store for products that the store split moves.

    Main products keep their variants as JSON, the other stores as rows, so a moved
    product has stock to sell only once it has rows. Returns (the new variants,
    the variant rows table with them under ids after the largest one).
    """
    moved = (split_candidates(catalog).filter(F.col("status") == "moved")
             .select(F.lit("main").alias("store"), "target_store", "product_id", "name", "price", "variants"))
    elements = explode_variants(moved).join(moved.select("product_id", "target_store"), "product_id")
    new = elements.select(F.col("target_store").alias("store"), "product_id", "pos", F.col("size").alias("taille"),
                          F.col("color").alias("couleur"), "stock", F.col("price").cast("decimal(10,2)").alias("price"))
    rows = distinct_variant_rows(product_variants)
    max_id = rows.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = add_positions(new, [F.col("product_id"), F.col("store"), F.col("pos")], id_bucket(F.col("product_id")))
    now = as_of_lit(as_of)
    fresh = (numbered.withColumn("id", max_id + F.col("position")).withColumn("active", F.lit(True))
             .withColumn("created_at", now).withColumn("updated_at", now))
    return new, rows.unionByName(fresh.select(*rows.columns))


# Brand-wide edits in order: (brand id, column or name_prefix, value).
BRAND_EDITS = ((2, "active", False), (2, "new", False), (4, "store_type", "sneakers"), (4, "name_prefix", "PROMO"),
               (7, "price", "99.00"), (7, "new", True))


def edit_brand_products(catalog: DataFrame, brands: DataFrame, product_variants: DataFrame,
                        edits: Sequence[tuple[int, str, object]] = BRAND_EDITS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply brand-wide edits in order; a product of several brands gets the edits of each.

    Membership is judged before any edit. An edit is refused when the brand is unknown,
    a name prefix is empty or a label is not one of the shop's. Returns (edited products
    with the number of edits that reached them, new catalog, repriced variant rows).
    """
    unknown = {column for _, column, _ in edits} - {"active", "new", "store_type", "name_prefix", "price"}
    if unknown:
        raise ValueError(f"brand edits cannot change {sorted(unknown)}")
    accepted = [(b, c, v) for b, c, v in edits
                if not (c == "name_prefix" and not v or c == "store_type" and v not in KNOWN_STORE_TYPES)]
    members = (brand_membership(catalog, brands).filter(F.col("member_brand_id").isin([b for b, _, _ in accepted]))
               .groupBy("store", "product_id").agg(F.collect_set("member_brand_id").alias("_brands")))
    values = {c: F.col(c) for c in ("name", "price", "store_type", "active", "new")}
    count, priced = F.lit(0).cast("bigint"), F.lit(False)
    for brand, column, value in accepted:
        reached = F.array_contains("_brands", F.lit(brand).cast("bigint"))
        target = "name" if column == "name_prefix" else column
        new = (F.concat(F.lit(f"{value} "), values["name"]) if column == "name_prefix"
               else F.lit(value).cast(catalog.schema[column].dataType))
        values[target] = F.when(reached, new).otherwise(values[target])
        count += reached.cast("bigint")
        priced |= reached & F.lit(column == "price")
    marked = catalog.join(members, ["store", "product_id"], "left")
    hit = marked.filter(F.col("_brands").isNotNull())
    changes = hit.select("store", "product_id", values["name"].alias("name"),
                         values["price"].cast("decimal(10,2)").alias("price"), values["store_type"].alias("store_type"),
                         values["active"].alias("active"), values["new"].alias("new"), count.alias("edits"))
    edited = marked.select(*[F.when(F.col("_brands").isNull(), F.col(c)).otherwise(values[c]).alias(c)
                             if c in values else F.col(c) for c in catalog.columns])
    prices = hit.filter(priced).select("store", "product_id", values["price"].alias("_price"))
    rows = (distinct_variant_rows(product_variants).join(prices, ["store", "product_id"])
            .withColumn("price", F.col("_price")).select(*product_variants.columns))
    return changes, edited, rows


def parent_deletion_plan(brands: DataFrame, accounts: DataFrame, catalog: DataFrame, orders: DataFrame) -> DataFrame:
    """Whether each brand and account may be deleted: 'blocked' while products or open orders use it."""
    kinds = catalog.groupBy("brand_id", "brand").agg(F.count(F.lit(1)).alias("n"))
    by_id = kinds.join(brands.select("id"), F.col("brand_id") == F.col("id")).select("id", "n")
    by_name = (kinds.join(brands.select("id", "name"), F.col("brand") == F.col("name"))
               .filter(~F.col("brand_id").eqNullSafe(F.col("id"))).select("id", "n"))
    open_orders = (orders.filter(~F.col("status").isin("delivered", "cancelled")).groupBy(F.col("user_id").alias("id"))
                   .agg(F.count(F.lit(1)).alias("n")))

    def plan(table: str, parents: DataFrame, uses: DataFrame) -> DataFrame:
        total = uses.groupBy("id").agg(F.sum("n").alias("n"))
        n = F.coalesce("n", F.lit(0)).cast("bigint")
        return (parents.select("id").join(total, "id", "left")
                .select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"), n.alias("uses"),
                        F.when(n > 0, F.lit("blocked")).otherwise(F.lit("delete")).alias("decision")))

    return plan("brands", brands, by_id.unionByName(by_name)).unionByName(plan("accounts", accounts, open_orders))


def verify_migration(split_result: DataFrame) -> DataFrame:
    """Per target store: expected, moved, re-pointed references, missing ids."""
    stores = split_result.sparkSession.createDataFrame([(s,) for s in SPLIT_TARGETS], "target_store string")
    agg = split_result.groupBy("target_store").agg(
        F.count(F.lit(1)).alias("expected"),
        F.count_if(F.col("status") == "moved").alias("moved"),
        F.sum(F.when(F.col("status") == "moved", F.col("lines") + F.col("reviews") + F.col("favorites")))
        .alias("repointed"),
        F.array_sort(F.collect_list(F.when(F.col("status") != "moved", F.col("product_id")))).alias("missing_ids"))
    return (stores.join(agg, "target_store", "left")
            .select("target_store", F.coalesce("expected", F.lit(0)).cast("bigint").alias("expected"),
                    F.coalesce("moved", F.lit(0)).cast("bigint").alias("moved"),
                    F.coalesce("repointed", F.lit(0)).cast("bigint").alias("repointed"),
                    F.coalesce("missing_ids", F.array().cast("array<bigint>")).alias("missing_ids")))


def validate_products(catalog: DataFrame) -> DataFrame:
    """Failing entry rules per product: name, price, old_price, variants."""
    name = strip_ws(F.col("name"))
    bad_variant = (explode_variants(catalog)
                   .filter(F.col("size").isNull() | (F.col("size") == "") | F.col("color").isNull()
                           | (F.col("color") == "") | F.col("stock").isNull() | (F.col("stock") < 0))
                   .select("store", "product_id").distinct().withColumn("_badv", F.lit(True)))
    j = catalog.join(bad_variant, ["store", "product_id"], "left")
    price_bad = F.when(F.col("store") == "main", F.col("price") < 0).otherwise(F.col("price") <= 0)
    checks = [
        ("name", name.isNull() | (name == "")),
        ("old_price", F.col("old_price").isNotNull() & (F.col("old_price") <= F.col("price"))),
        ("price", F.coalesce(price_bad, F.lit(True))),
        ("variants", F.coalesce(F.col("_badv"), F.lit(False))),
    ]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks]))
    return (j.select("store", "product_id", F.array_sort(reasons).alias("reasons"))
            .filter(F.size("reasons") > 0))


def normalize_brand_assets(brands: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Logo paths per brand: override, else derived from the cleaned name, else a placeholder."""
    clean = F.regexp_replace(F.upper(strip_ws(F.col("name"))), " ", "_")
    derived = brands.select(
        F.col("id").alias("brand_id"),
        F.when(clean != "", F.concat(F.lit("/brands/"), clean, F.lit("_b.png"))).otherwise(F.lit(PLACEHOLDER_LOGO))
        .alias("logo_light"),
        F.when(clean != "", F.concat(F.lit("/brands/"), clean, F.lit("_w.png"))).otherwise(F.lit(PLACEHOLDER_LOGO))
        .alias("logo_dark"))
    if overrides is None:
        return derived
    o = overrides.select("brand_id", F.col("logo_light").alias("_ol"), F.col("logo_dark").alias("_od"))
    return (derived.join(o, "brand_id", "left")
            .select("brand_id", F.coalesce("_ol", "logo_light").alias("logo_light"),
                    F.coalesce("_od", "logo_dark").alias("logo_dark")))


def extract_archive_images(archives: DataFrame) -> DataFrame:
    """Archive image paths as child rows with a 1-based display order."""
    return (archives.filter(F.col("image_paths").isNotNull())
            .select(F.col("id").alias("archive_id"), F.posexplode("image_paths").alias("_pos", "image_path"))
            .filter(F.col("image_path").isNotNull() & (strip_ws(F.col("image_path")) != ""))
            .select("archive_id", "image_path", (F.col("_pos") + 1).cast("int").alias("display_order")))


def apply_changes(target: DataFrame, changes: DataFrame, key: Sequence[str], owner_col: str | None = None,
                  columns: Sequence[str] | None = None, null_overwrites: bool = False, as_of: str | None = None
                  ) -> tuple[DataFrame, DataFrame]:
    """Apply ordered changes to target. Returns (new table, changes with their outcome).

    changes columns: key columns, seq (order), op ('patch', 'toggle', 'delete'),
    column, value (text, cast to the column's type), actor_id, actor_is_admin. Only
    admins may change a row, and its owner where owner_col names them. columns lists
    what may be changed: by default every column of a simple type but the key and the
    stamps. Changed rows get updated_at = as_of when the table has that column.

    outcome: 'unknown_row' (no such row, or deleted by an earlier change), 'forbidden',
    'unknown_action', 'unknown_column', 'bad_value' (the text does not fit the type, or
    a toggle of a column that is not boolean), 'kept' (a patch with a null value, unless
    null_overwrites), else 'applied'.
    """
    keys, types = list(key), dict(target.dtypes)
    fixed = {*keys, "created_at", "updated_at"}
    editable = [c for c in columns or types if c not in fixed and not types[c].startswith(("array", "struct", "map"))]
    owner = F.col(owner_col) if owner_col else F.lit(None).cast("bigint")
    ch = changes.join(target.select(*keys, owner.alias("_owner"), F.lit(True).alias("_exists")), keys, "left")
    allowed = F.coalesce(F.col("actor_is_admin"), F.lit(False)) | F.coalesce(F.col("actor_id") == F.col("_owner"), F.lit(False))
    gone = (ch.filter(F.col("_exists") & allowed & (F.col("op") == "delete"))
            .groupBy(*keys).agg(F.min("seq").alias("_gone")))
    fits = F.lit(False)
    for c in editable:
        fits = F.when(F.col("column") == c, F.col("value").try_cast(types[c]).isNotNull()).otherwise(fits)
    patch, toggle = F.col("op") == "patch", F.col("op") == "toggle"
    booleans = [c for c in editable if types[c] == "boolean"]
    outcome = (F.when(F.col("_exists").isNull() | F.coalesce(F.col("seq") > F.col("_gone"), F.lit(False)), F.lit("unknown_row"))
               .when(~allowed, F.lit("forbidden"))
               .when(F.col("op") == "delete", F.lit("applied"))
               .when(~F.coalesce(patch | toggle, F.lit(False)), F.lit("unknown_action"))
               .when(~F.coalesce(F.col("column").isin(editable), F.lit(False)), F.lit("unknown_column"))
               .when(toggle, F.when(F.col("column").isin(booleans), F.lit("applied")).otherwise(F.lit("bad_value")))
               .when(F.col("value").isNull(), F.lit("applied" if null_overwrites else "kept"))
               .when(fits, F.lit("applied")).otherwise(F.lit("bad_value")))
    ch = ch.join(gone, keys, "left").withColumn("outcome", outcome)
    ok = ch.filter((F.col("outcome") == "applied") & (F.col("op") != "delete"))
    # A column ends as its last patch says, turned over by the toggles after it.
    patches = (ok.filter(patch).groupBy(*keys, "column")
               .agg(F.max_by(F.struct("value"), "seq").alias("_patch"), F.max("seq").alias("_at")))
    turned = (ok.filter(toggle).select(*keys, "column", "seq").join(patches, [*keys, "column"], "left")
              .filter(F.col("_at").isNull() | (F.col("seq") > F.col("_at")))
              .groupBy(*keys, "column").agg((F.count(F.lit(1)) % 2 == 1).alias("_turn")))
    ends = (patches.join(turned, [*keys, "column"], "full").groupBy(*keys)
            .agg(*[F.first(F.when(F.col("column") == c, F.struct("_patch", "_turn")), ignorenulls=True).alias(f"_new_{c}")
                   for c in editable], F.lit(True).alias("_changed")))
    out = target.join(gone, keys, "left_anti").join(ends, keys, "left")
    for c in editable:
        new = F.col(f"_new_{c}")
        value = F.when(new["_patch"].isNotNull(), new["_patch"]["value"].try_cast(types[c])).otherwise(F.col(c))
        if c in booleans:
            value = F.when(new["_turn"], ~value).otherwise(value)
        out = out.withColumn(c, value)
    if "updated_at" in types:
        out = out.withColumn("updated_at", F.when(F.col("_changed"), as_of_lit(as_of)).otherwise(F.col("updated_at")))
    return out.select(*target.columns), ch.select(*changes.columns, "outcome")


# Reference SQL (DuckDB, over the raw tables) for the maintenance jobs.
_CATALOG = "WITH catalog AS (SELECT DISTINCT ON (store, id) *, id AS product_id FROM products)"
_ORDERED = """, ordered AS (SELECT DISTINCT
    CASE WHEN product_id IS NOT NULL THEN 'main' WHEN corner_product_id IS NOT NULL THEN 'corner'
         WHEN sneakers_product_id IS NOT NULL THEN 'sneakers' WHEN kids_product_id IS NOT NULL THEN 'kids' END AS store,
    coalesce(product_id, corner_product_id, sneakers_product_id, kids_product_id) AS product_id FROM order_lines)"""
_MEMBERS = """, members AS (SELECT DISTINCT c.store, c.product_id FROM catalog c, brands b WHERE b.id = 7 AND
    (c.brand_id = b.id OR lower(regexp_replace(c.brand, '^\\s+|\\s+$', '', 'g'))
                          = lower(regexp_replace(b.name, '^\\s+|\\s+$', '', 'g'))))"""

ARCHIVE_SEASONAL_SQL = _CATALOG + """
SELECT store, product_id, 'archived' AS stock_status, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS last_stock_update
FROM catalog WHERE store = 'sneakers' AND stock_status = 'seasonal'
  AND last_stock_update < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 6 MONTH
"""

PURGE_STALE_PRODUCTS_SQL = _CATALOG + _ORDERED + """
SELECT c.store, c.product_id FROM catalog c
WHERE c.active = false AND c.stock_status = 'archived'
  AND (c.last_stock_update IS NULL OR c.last_stock_update < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 12 MONTH)
  AND NOT EXISTS (SELECT 1 FROM ordered o WHERE o.store = c.store AND o.product_id = c.product_id)
"""

DELETION_PLAN_SQL = _CATALOG + _ORDERED + """
, req AS (SELECT store, product_id FROM catalog
          WHERE (store = 'corner' AND _actiontype IN ('delete', 'hardDelete')) OR (store = 'main' AND store_type = 'deleted'))
SELECT r.store, r.product_id, o.product_id IS NOT NULL AS ordered,
       CASE WHEN o.product_id IS NOT NULL AND r.store = 'main' THEN 'blocked'
            WHEN o.product_id IS NOT NULL AND r.store = 'corner' THEN 'soft_delete' ELSE 'delete' END AS decision
FROM req r LEFT JOIN ordered o ON o.store = r.store AND o.product_id = r.product_id
"""

CASCADE_DELETE_SQL = _CATALOG + """
, roots AS (SELECT DISTINCT store, product_id FROM catalog WHERE brand_id = 7),
  keyed AS (
    SELECT 'products' AS t, store AS s, id AS p FROM products
    UNION ALL SELECT 'product_variants', store, product_id FROM product_variants
    UNION ALL SELECT 'order_lines',
      CASE WHEN product_id IS NOT NULL THEN 'main' WHEN corner_product_id IS NOT NULL THEN 'corner'
           WHEN sneakers_product_id IS NOT NULL THEN 'sneakers' WHEN kids_product_id IS NOT NULL THEN 'kids' END,
      coalesce(product_id, corner_product_id, sneakers_product_id, kids_product_id) FROM order_lines
    UNION ALL SELECT 'reviews', CASE WHEN is_corner_product THEN 'corner' ELSE 'main' END,
      CASE WHEN is_corner_product THEN corner_product_id ELSE product_id END FROM reviews
    UNION ALL SELECT 'favorites', CASE WHEN is_corner_product THEN 'corner' ELSE 'main' END, product_id FROM favorites)
SELECT t AS table_name,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM roots r WHERE r.store = k.s AND r.product_id = k.p)) AS deleted,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM roots r WHERE r.store = k.s AND r.product_id = k.p)) AS remaining
FROM keyed k GROUP BY t
"""

BULK_UPDATE_BRAND_SQL = _CATALOG + _MEMBERS + """
SELECT c.store, c.product_id, c.featured AS featured_before, true AS featured
FROM catalog c JOIN members m USING (store, product_id)
"""

REPRICE_SQL = _CATALOG + _MEMBERS + """
, v AS (SELECT store, product_id, count(*) AS n FROM (SELECT DISTINCT ON (id) * FROM product_variants) GROUP BY ALL)
SELECT c.store, c.product_id, c.price, CAST(round(c.price * 1.10, 2) AS DECIMAL(10,2)) AS new_price,
       coalesce(v.n, 0) AS variant_rows
FROM catalog c JOIN members m USING (store, product_id) LEFT JOIN v USING (store, product_id)
"""

SPLIT_CATALOG_SQL = _CATALOG + """
, cand AS (SELECT product_id, store_type AS target_store FROM catalog
           WHERE store = 'main' AND active AND store_type IN ('sneakers', 'kids')),
  s AS (SELECT c.*, EXISTS (SELECT 1 FROM catalog x WHERE x.store = c.target_store AND x.product_id = c.product_id)
               AS conflict FROM cand c)
SELECT product_id, target_store, CASE WHEN conflict THEN 'conflict' ELSE 'moved' END AS status,
       CASE WHEN conflict THEN 0 ELSE (SELECT count(*) FROM order_lines l WHERE l.product_id = s.product_id) END AS lines,
       CASE WHEN conflict THEN 0 ELSE (SELECT count(*) FROM reviews r WHERE r.product_id = s.product_id
                                       AND NOT coalesce(r.is_corner_product, false)) END AS reviews,
       CASE WHEN conflict THEN 0 ELSE (SELECT count(*) FROM favorites f WHERE f.product_id = s.product_id
                                       AND NOT coalesce(f.is_corner_product, false)) END AS favorites
FROM s
"""

VERIFY_MIGRATION_SQL = SPLIT_CATALOG_SQL.replace(
    "\nSELECT product_id, target_store, CASE", "\n, split AS (SELECT product_id, target_store, CASE", 1
) + """)
SELECT t.target_store, count(s.product_id) AS expected, count(s.product_id) FILTER (WHERE s.status = 'moved') AS moved,
       coalesce(sum(s.lines + s.reviews + s.favorites) FILTER (WHERE s.status = 'moved'), 0) AS repointed,
       coalesce(list_sort(list(s.product_id) FILTER (WHERE s.status <> 'moved')), []) AS missing_ids
FROM (VALUES ('sneakers'), ('kids')) t(target_store) LEFT JOIN split s USING (target_store) GROUP BY t.target_store
"""

NORMALIZE_BRAND_ASSETS_SQL = """
WITH c AS (SELECT id, replace(upper(regexp_replace(name, '^\\s+|\\s+$', '', 'g')), ' ', '_') AS clean FROM brands)
SELECT id AS brand_id,
       CASE WHEN clean <> '' THEN '/brands/' || clean || '_b.png' ELSE '/brands/placeholder.png' END AS logo_light,
       CASE WHEN clean <> '' THEN '/brands/' || clean || '_w.png' ELSE '/brands/placeholder.png' END AS logo_dark
FROM c
"""

VALIDATE_PRODUCTS_SQL = EXPLODE_VARIANTS_SQL.replace("\nSELECT store, product_id, CAST(pos AS INTEGER)",
                                                     "\n, ex AS (SELECT store, product_id, CAST(pos AS INTEGER)", 1) + """),
  badv AS (SELECT DISTINCT store, product_id FROM ex
           WHERE size IS NULL OR size = '' OR color IS NULL OR color = '' OR stock IS NULL OR stock < 0),
  r AS (SELECT c.store, c.product_id, list_filter([
          CASE WHEN regexp_replace(c.name, '^\\s+|\\s+$', '', 'g') IS NULL
                 OR regexp_replace(c.name, '^\\s+|\\s+$', '', 'g') = '' THEN 'name' END,
          CASE WHEN c.old_price IS NOT NULL AND c.old_price <= c.price THEN 'old_price' END,
          CASE WHEN coalesce(CASE WHEN c.store = 'main' THEN c.price < 0 ELSE c.price <= 0 END, true) THEN 'price' END,
          CASE WHEN b.product_id IS NOT NULL THEN 'variants' END], lambda x: x IS NOT NULL) AS reasons
        FROM catalog c LEFT JOIN badv b ON b.store = c.store AND b.product_id = c.product_id)
SELECT store, product_id, list_sort(reasons) AS reasons FROM r WHERE len(reasons) > 0
"""

LIFECYCLE_CLEANUP_SQL = _CATALOG + _ORDERED + """
, archived AS (SELECT store, product_id FROM catalog WHERE store = 'sneakers' AND stock_status = 'seasonal'
               AND last_stock_update < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 6 MONTH),
  purged AS (SELECT c.store, c.product_id FROM catalog c
             WHERE c.active = false AND c.stock_status = 'archived'
               AND (c.last_stock_update IS NULL
                    OR c.last_stock_update < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 12 MONTH)
               AND NOT EXISTS (SELECT 1 FROM ordered o WHERE o.store = c.store AND o.product_id = c.product_id))
SELECT store, product_id, 'archived' AS action FROM archived
UNION ALL SELECT store, product_id, 'purged' FROM purged
"""

REPLACE_VARIANTS_SQL = EXPLODE_VARIANTS_SQL.replace("\nSELECT store, product_id, CAST(pos AS INTEGER)",
                                                    "\n, ex AS (SELECT store, product_id, CAST(pos AS INTEGER)", 1) + """),
  added AS (SELECT store, product_id, count(*) AS added FROM ex
            WHERE store IN ('corner', 'sneakers', 'kids') GROUP BY ALL),
  old AS (SELECT store, product_id, count(*) AS n FROM (SELECT DISTINCT ON (id) * FROM product_variants) GROUP BY ALL)
SELECT a.store, a.product_id, coalesce(o.n, 0) AS deactivated, a.added
FROM added a LEFT JOIN old o USING (store, product_id)
"""

SPLIT_VARIANTS_SQL = EXPLODE_VARIANTS_SQL.replace("SELECT store, product_id, CAST(pos", ", el_rows AS (SELECT store, product_id, CAST(pos") + """)
, moved AS (SELECT product_id, store_type AS target FROM catalog c
            WHERE store = 'main' AND active AND store_type IN ('sneakers', 'kids')
              AND NOT EXISTS (SELECT 1 FROM catalog x WHERE x.store = c.store_type AND x.product_id = c.product_id))
SELECT m.target AS store, e.product_id, e.pos, e.size AS taille, e.color AS couleur, e.stock, e.price
FROM el_rows e JOIN moved m USING (product_id) WHERE e.store = 'main'
"""

EDIT_BRAND_PRODUCTS_SQL = _CATALOG + """
, m AS (SELECT c.store, c.product_id, bool_or(b.id = 2) AS b2, bool_or(b.id = 4) AS b4, bool_or(b.id = 7) AS b7
        FROM catalog c JOIN brands b ON c.brand_id = b.id OR lower(regexp_replace(c.brand, '^\\s+|\\s+$', '', 'g'))
                                                           = lower(regexp_replace(b.name, '^\\s+|\\s+$', '', 'g'))
        WHERE b.id IN (2, 4, 7) GROUP BY ALL)
SELECT c.store, c.product_id, CASE WHEN b4 THEN 'PROMO ' || name ELSE name END AS name,
       CASE WHEN b7 THEN 99.00 ELSE price END AS price, CASE WHEN b4 THEN 'sneakers' ELSE store_type END AS store_type,
       CASE WHEN b2 THEN false ELSE active END AS active, CASE WHEN b7 THEN true WHEN b2 THEN false ELSE "new" END AS "new",
       2 * (b2::BIGINT + b4::BIGINT + b7::BIGINT) AS edits
FROM catalog c JOIN m USING (store, product_id)
"""

PARENT_DELETION_PLAN_SQL = _CATALOG + """
, uses AS (SELECT 'brands' AS table_name, b.id AS row_id,
                  (SELECT count(*) FROM catalog c WHERE c.brand = b.name OR c.brand_id = b.id) AS uses FROM brands b
           UNION ALL
           SELECT 'accounts', a.id, (SELECT count(*) FROM shop_orders o
                                     WHERE o.user_id = a.id AND o.status NOT IN ('delivered', 'cancelled')) FROM accounts a)
SELECT *, CASE WHEN uses > 0 THEN 'blocked' ELSE 'delete' END AS decision FROM uses
"""
