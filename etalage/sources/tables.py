"""Load the raw shop tables from a folder of Parquet files.

Tables are read lazily, one Parquet dataset per table, so Catalyst can push
filters and column selections down into each scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

SHOP_TABLES = (
    "brands", "categories", "discount_codes", "accounts", "products",
    "product_variants", "shop_orders", "order_lines", "payment_events",
    "reviews", "favorites", "shop_requests",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


class ShopTables:
    """Lazily opened shop tables under one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        # Shop timestamps are UTC and reports bucket them by UTC day and month.
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def brands(self) -> DataFrame:
        return self.read("brands")

    @cached_property
    def categories(self) -> DataFrame:
        return self.read("categories")

    @cached_property
    def discount_codes(self) -> DataFrame:
        return self.read("discount_codes")

    @cached_property
    def accounts(self) -> DataFrame:
        return self.read("accounts")

    @cached_property
    def products(self) -> DataFrame:
        return self.read("products")

    @cached_property
    def product_variants(self) -> DataFrame:
        return self.read("product_variants")

    @cached_property
    def shop_orders(self) -> DataFrame:
        return self.read("shop_orders")

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.read("order_lines")

    @cached_property
    def payment_events(self) -> DataFrame:
        return self.read("payment_events")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.read("reviews")

    @cached_property
    def favorites(self) -> DataFrame:
        return self.read("favorites")

    @cached_property
    def shop_requests(self) -> DataFrame:
        return self.read("shop_requests")

    @cached_property
    def editorial(self) -> DataFrame:
        return self.read("editorial")

    @cached_property
    def stock_reservations(self) -> DataFrame:
        return self.read("stock_reservations")

    @cached_property
    def record_changes(self) -> DataFrame:
        return self.read("record_changes")

    @cached_property
    def product_templates(self) -> DataFrame:
        return self.read("product_templates")
