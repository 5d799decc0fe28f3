"""Positions over a whole table without funnelling it through one task.

A window with no partition key, or one keyed by a hot value, sorts all of its
rows in a single task. Here rows are first cut into coarse buckets that follow
the sort order; bucket sizes are counted (a small table), turned into starting
offsets, and rows are numbered within their own bucket only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from etalage.session import checkpoint_dir


def add_positions(df: DataFrame, order_cols: Sequence[Column], bucket: Column,
                  partition_cols: Sequence[str] = (), name: str = "position") -> DataFrame:
    """Add a 1-based position following order_cols within partition_cols.

    bucket must be non-decreasing along order_cols (negate it for descending
    orders) and coarse enough that there are far fewer buckets than rows.
    """
    parts = list(partition_cols)
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*parts).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*parts, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*parts, "_bucket").orderBy(*order_cols)
    return (tagged.join(offsets, [*parts, "_bucket"])
            .withColumn(name, (F.row_number().over(within) + F.col("_offset")).cast("bigint"))
            .drop("_bucket", "_offset"))


def add_sorted_positions(df: DataFrame, order_cols: Sequence[Column], partition_cols: Sequence[str] = (),
                         name: str = "position") -> DataFrame:
    """Add a 1-based position following order_cols within partition_cols, for any sort key, text included.

    Spark sorts the whole table by ranges that it samples, so no bucket is needed. The
    sorted rows are stored with their place; then each task's count gives the next one its
    offset. order_cols should end in a unique key, which also splits runs of equal names.
    """
    parts, task = list(partition_cols), F.shiftright("_at", 33)
    checkpoint_dir(df.sparkSession)
    placed = df.orderBy(*parts, *order_cols).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    runs = placed.groupBy(*parts, task.alias("_task")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*parts).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(*parts, "_task", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return (placed.withColumn("_task", task).join(runs, [*parts, "_task"])
            .withColumn(name, F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift"))


def time_bucket(ts: Column, seconds: int = 3600, descending: bool = False) -> Column:
    """Coarse time bucket of a timestamp, optionally reversed for newest-first orders."""
    b = F.floor(F.unix_seconds(ts) / F.lit(seconds))
    b = F.coalesce(b, F.lit(-(2 ** 40)))
    return -b if descending else b


def id_bucket(col: Column, width: int = 1 << 14) -> Column:
    return F.floor(col / F.lit(width))


def add_running_sums(df: DataFrame, values: dict[str, Column], order_cols: Sequence[Column],
                     bucket: Column, partition_cols: Sequence[str]) -> DataFrame:
    """Add, per name in values, the sum of that value over the strictly earlier
    rows of the same partition (in order_cols order).

    As with add_positions, a hot partition is split into buckets: bucket totals
    are summed into offsets, and rows are only ordered within their bucket.
    """
    parts = list(partition_cols)
    tagged = df.withColumn("_bucket", bucket)
    for name, value in values.items():
        tagged = tagged.withColumn(f"_v_{name}", F.coalesce(value, F.lit(0)))
    totals = tagged.groupBy(*parts, "_bucket").agg(
        *[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    before = (Window.partitionBy(*parts).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*parts, "_bucket", *[
        F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in values])
    within = (Window.partitionBy(*parts, "_bucket").orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, -1))
    out = tagged.join(offsets, [*parts, "_bucket"])
    for n in values:
        out = out.withColumn(n, F.coalesce(F.sum(f"_v_{n}").over(within), F.lit(0)) + F.col(f"_o_{n}"))
    return out.drop("_bucket", *[f"_v_{n}" for n in values], *[f"_o_{n}" for n in values])


def add_running_last(df: DataFrame, values: dict[str, Column], order_cols: Sequence[Column],
                     bucket: Column, partition_cols: Sequence[str]) -> DataFrame:
    """Add, per name in values, the last non-null value of the strictly earlier rows of the
    same partition. Hot partitions are split into buckets as in add_running_sums."""
    parts = list(partition_cols)
    tagged = df.withColumn("_bucket", bucket)
    for name, value in values.items():
        tagged = tagged.withColumn(f"_v_{name}", value)
    ends = tagged.groupBy(*parts, "_bucket").agg(*[
        F.max_by(f"_v_{n}", F.when(F.col(f"_v_{n}").isNotNull(), F.struct(*order_cols))).alias(f"_e_{n}") for n in values])
    before = (Window.partitionBy(*parts).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = ends.select(*parts, "_bucket", *[F.last(f"_e_{n}", ignorenulls=True).over(before).alias(f"_o_{n}") for n in values])
    within = (Window.partitionBy(*parts, "_bucket").orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, -1))
    out = tagged.join(carried, [*parts, "_bucket"])
    for n in values:
        out = out.withColumn(n, F.coalesce(F.last(f"_v_{n}", ignorenulls=True).over(within), F.col(f"_o_{n}")))
    return out.drop("_bucket", *[f"_v_{n}" for n in values], *[f"_o_{n}" for n in values])
