"""Order repair as one job: link orphans by email, rebuild addresses from the
customer or payment details, then give the rest placeholder addresses.

The result records where each order's address came from. Running the job on
its own output changes nothing: repaired addresses are valid, and an existing
address_source is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etalage.functions.columns import non_empty
from etalage.operators.orders import (PLACEHOLDER_ADDRESS, fill_orphan_users, needs_address_repair,
                                      repair_addresses)


def repair_orders(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    linked = fill_orphan_users(orders, accounts)
    fixes = repair_addresses(linked).select(
        F.col("order_id").alias("id"), F.col("source").alias("_source"), F.col("address").alias("_addr"),
        F.col("city").alias("_city"), F.col("postal_code").alias("_postal"), F.col("country").alias("_country"))
    j = linked.join(fixes, "id", "left")
    fixed = F.col("_source").isNotNull()
    defaulted = F.col("_needs") & ~fixed
    info = F.col("shipping_info")
    empty_info = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name)
                            for f in orders.schema["shipping_info"].dataType.fields])
    base = F.coalesce(info, empty_info)
    repaired_info = (base.withField("address", F.col("_addr")).withField("city", F.col("_city"))
                     .withField("postalCode", F.col("_postal")).withField("country", F.col("_country"))
                     .withField("hasAddress", F.lit(True)).withField("isValid", F.lit(True)))
    default_info = (base.withField("address", F.coalesce(non_empty(base["address"]), F.lit(PLACEHOLDER_ADDRESS)))
                    .withField("deliveryType", F.coalesce(non_empty(base["deliveryType"]), F.lit("standard")))
                    .withField("addressType", F.lit("shipping"))
                    .withField("hasAddress", F.lit(True)).withField("isValid", F.lit(True)))
    source = (F.when(fixed, F.col("_source")).when(defaulted, F.lit("default")).otherwise(F.lit("original")))
    if "address_source" in orders.columns:
        source = F.when(F.col("address_source").isNotNull() & (source == "original"),
                        F.col("address_source")).otherwise(source)
    out = (j.withColumn("_needs", needs_address_repair())
           .withColumn("shipping_info", F.when(fixed, repaired_info).when(defaulted, default_info).otherwise(info))
           .withColumn("address_source", source))
    cols = [c for c in orders.columns if c != "address_source"] + ["address_source"]
    return out.select(*cols)
