"""Every version of a product with the time it was valid, from the products and their changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etalage.functions.ranking import add_positions, add_running_last, add_running_sums, time_bucket
from etalage.operators.maintenance import apply_changes
from etalage.session import checkpoint_dir

KEY = ["store", "product_id"]
TRACKED = ("name", "price", "active", "featured", "new")
_DAY = 86400


def _values_over_time(changes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Applied patches and toggles with the tracked values `before` and `after` each.

    A value is that of the last patch, turned over if the toggles since then are odd in
    number. Both are running figures, so a product with very many changes is split by day.
    """
    types = dict(catalog.dtypes)
    booleans = [c for c in TRACKED if types[c] == "boolean"]
    order, day = [F.col("created_at"), F.col("id")], time_bucket(F.col("created_at"), _DAY)

    def is_change(op: str, column: str) -> Column:
        return (F.col("op") == op) & (F.col("column") == column)

    turned = add_running_sums(changes, {f"_turns_{c}": is_change("toggle", c).cast("int") for c in booleans}, order, day, KEY)

    def turns(c: str) -> Column:
        return F.col(f"_turns_{c}") if c in booleans else F.lit(0)

    patch = {c: F.when(is_change("patch", c), F.struct(F.col("value").try_cast(types[c]).alias("value"), turns(c).cast("bigint").alias("turns")))
             for c in TRACKED}
    known = add_running_last(turned, {f"_last_{c}": patch[c] for c in TRACKED}, order, day, KEY)

    def value(c: str, last: Column, count: Column) -> Column:
        start = F.when(last.isNull(), F.col(f"_start.{c}")).otherwise(last["value"])
        if c not in booleans:
            return start.alias(c)
        return F.when((count - F.coalesce(last["turns"], F.lit(0))) % 2 == 1, ~start).otherwise(start).alias(c)

    before = F.struct(*[value(c, F.col(f"_last_{c}"), turns(c)) for c in TRACKED])
    after = F.struct(*[value(c, F.coalesce(patch[c], F.col(f"_last_{c}")), turns(c) + is_change("toggle", c).cast("int")) for c in TRACKED])
    return (known.join(catalog.select(*KEY, F.struct(*TRACKED).alias("_start")), KEY)
            .select(*KEY, "created_at", "id", before.alias("before"), after.alias("after")))


def product_history(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per version of each product: its tracked values, valid_from and valid_to.

    changes is as in apply_changes, with created_at and id instead of seq. Version 1 holds
    the values before any change, with valid_from null. A version starts at each time whose
    applied changes together alter a tracked value. The last version of a deleted product
    ends with the delete, and none starts at that time.
    """
    checkpoint_dir(catalog.sparkSession)
    outcomes = apply_changes(catalog, changes.withColumn("seq", F.struct("created_at", "id")), KEY)[1]
    applied = outcomes.filter("outcome = 'applied'").select(*KEY, "created_at", "id", "op", "column", "value").checkpoint()
    deleted = applied.filter("op = 'delete'").groupBy(*KEY).agg(F.min("created_at").alias("deleted_at"))
    values = _values_over_time(applied.filter((F.col("op") != "delete") & F.col("column").isin(*TRACKED)), catalog)
    starts = (values.groupBy(*KEY, "created_at").agg(F.min_by("before", "id").alias("_old"), F.max_by("after", "id").alias("_new"))
              .filter(~F.col("_old").eqNullSafe(F.col("_new")))
              .join(deleted.withColumnRenamed("deleted_at", "created_at"), [*KEY, "created_at"], "left_anti"))
    later = (add_positions(starts, [F.col("created_at")], time_bucket(F.col("created_at"), _DAY), KEY, "version")
             .select(*KEY, (F.col("version") + 1).cast("int").alias("version"), "_new.*", F.col("created_at").alias("valid_from")).checkpoint())
    first = catalog.select(*KEY, F.lit(1).alias("version"), *TRACKED, F.lit(None).cast("timestamp").alias("valid_from"))
    ends = later.select(*KEY, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("_next"))
    return (first.unionByName(later).join(ends, [*KEY, "version"], "left").join(deleted, KEY, "left")
            .select(*KEY, "version", *TRACKED, "valid_from", F.coalesce("_next", "deleted_at").alias("valid_to")))
