"""One runnable job per shop query: (spark, tables_dir) -> DataFrame.

Jobs whose purpose includes persisting a table write it under the session's
output folder (see etalage.session.output_root) in a new run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etalage.operators import catalog as cat
from etalage.operators import history
from etalage.operators import inserts
from etalage.operators import inventory as inv
from etalage.operators import maintenance as mnt
from etalage.operators import provider as prov
from etalage.operators import orders as ords
from etalage.operators import payments as pay
from etalage.operators import social
from etalage.operators import reports as rep
from etalage.operators import requests as req
from etalage.operators import templates as tpl
from etalage.operators import variant_edits
from etalage.operators import variants as var
from etalage.sources.sinks import persist_table, persist_tables
from etalage.session import new_output_path
from etalage.sources import files
from etalage.sources.tables import SHOP_TABLES, ShopTables


def _catalog(t: ShopTables, where=None) -> DataFrame:
    """The unified catalog, optionally limited to rows matching `where`.

    Repeated (store, id) rows are exact copies, so filtering the raw rows
    before they are collapsed gives the same rows, and lets the filter reach
    the Parquet scan and shrink the shuffle of the collapse.
    """
    products = t.products if where is None else t.products.filter(where)
    return cat.unify_catalog(products)


# ---- catalog -------------------------------------------------------------

def unify_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stack the four stores into one catalog, written partitioned by store."""
    t = ShopTables(spark, tables_dir)
    unified = _catalog(t)
    stored = persist_table(spark, unified, "unify_catalog", "catalog", partition_by=["store"])
    return stored.select(*cat.CATALOG_REPORT_COLUMNS)


def live_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return cat.live_catalog(_catalog(t, cat.live_filter())).select("store", "product_id", "name", "store_type")


def filter_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return cat.filter_catalog(_catalog(t, cat.filter_catalog_condition())).select("store", "product_id", "name", "price")


def search_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return cat.search_catalog(_catalog(t, cat.search_condition())).select("store", "product_id", "name", "in_name")


def filter_by_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return cat.filter_by_variant(var.explode_variants(_catalog(t)))


def browse_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return cat.browse_catalog(_catalog(t, cat.browse_condition()))


def list_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return cat.list_records(t.editorial, t.brands, t.categories, _catalog(t, cat.browse_condition()))


def paginate_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return cat.paginate_catalog(_catalog(t, cat.live_filter()))


def sitemap_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return cat.sitemap_feed(_catalog(t))


def all_brand_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return cat.all_brand_names(t.products, t.brands)


def brand_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return cat.brand_products(_catalog(t), t.brands)


def resolve_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return cat.resolve_products(cat.stock_request_refs(t.shop_requests), _catalog(t))


def store_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.store_stats(_catalog(ShopTables(spark, tables_dir), F.col("store").isin("main", "sneakers", "kids")))


def store_type_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.store_type_stats(_catalog(ShopTables(spark, tables_dir), cat.live_filter() & (F.col("store") == "main")))


def catalog_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.catalog_health(_catalog(ShopTables(spark, tables_dir)))


def brand_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return cat.brand_profile(_catalog(t), t.brands)


def brand_active_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return cat.brand_active_counts(_catalog(t), t.brands)


# ---- variants ------------------------------------------------------------

def explode_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return var.explode_variants(_catalog(ShopTables(spark, tables_dir)))


def nest_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    nested = var.nest_variants(_catalog(t), t.product_variants)
    updated = var.with_nested_variants(_catalog(t), nested, t.product_variants)
    persist_table(spark, updated, "nest_variants", "catalog", partition_by=["store"])
    return nested


def variant_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return var.variant_stats(_catalog(t), t.product_variants)


def variant_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return var.variant_options(ShopTables(spark, tables_dir).product_variants)


def top_variant_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return var.top_variant_products(t.product_variants, _catalog(t))


def list_product_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return var.list_product_variants(ShopTables(spark, tables_dir).product_variants)


def audit_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return var.audit_variants(_catalog(ShopTables(spark, tables_dir)))


def normalize_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return var.normalize_images(_catalog(ShopTables(spark, tables_dir)))


# ---- reports -------------------------------------------------------------

def dashboard_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return rep.dashboard_totals(t.shop_orders, t.products, t.accounts)


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.monthly_sales(ShopTables(spark, tables_dir).shop_orders)


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.daily_sales(ShopTables(spark, tables_dir).shop_orders)


def weekly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.weekly_sales(ShopTables(spark, tables_dir).shop_orders)


def customer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return rep.customer_activity(t.accounts, t.shop_orders)


def category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return rep.category_sales(t.categories, _catalog(t), t.order_lines)


def brand_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return rep.brand_sales(t.brands, _catalog(t), t.order_lines)


def order_link_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.order_link_stats(ShopTables(spark, tables_dir).shop_orders)


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return rep.top_products(t.order_lines, _catalog(t))


def top_category_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return rep.top_category_products(t.order_lines, _catalog(t), t.categories)


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return rep.top_customers(t.accounts, t.shop_orders)


def recent_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return rep.recent_orders(t.shop_orders, t.accounts)


# ---- orders --------------------------------------------------------------

def resolve_item_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return ords.resolve_item_store(t.order_lines, _catalog(t))


def orders_with_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return ords.orders_with_items(t.shop_orders, t.order_lines)


def search_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return ords.search_orders(t.shop_orders, t.order_lines, t.accounts)


def link_orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link orphan orders by email and write the orders with filled user ids."""
    t = ShopTables(spark, tables_dir)
    persist_table(spark, ords.fill_orphan_users(t.shop_orders, t.accounts), "link_orphan_orders", "orders")
    return ords.link_orphan_orders(t.shop_orders, t.accounts)


def audit_order_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return ords.audit_order_emails(t.shop_orders, t.accounts)


def repair_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ords.repair_addresses(ShopTables(spark, tables_dir).shop_orders)


def default_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ords.default_addresses(ShopTables(spark, tables_dir).shop_orders)


def backfill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return ords.backfill_defaults(_catalog(t), t.shop_orders, t.accounts)


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return ords.check_constraints(t.shop_orders, t.order_lines, t.reviews, t.discount_codes,
                                  t.products, t.categories)


def price_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return ords.price_carts(t.shop_orders, t.order_lines, _catalog(t), t.discount_codes)


def apply_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount per coded order; writes the codes with raised usage counts."""
    t = ShopTables(spark, tables_dir)
    subtotals = ords.cart_subtotals(t.shop_orders, t.order_lines, _catalog(t))
    discounts = persist_table(spark, ords.apply_discounts(subtotals, t.discount_codes),
                              "apply_discounts", "discounts")
    persist_table(spark, ords.codes_with_usage(t.discount_codes, discounts), "apply_discounts", "discount_codes")
    return discounts


# ---- reviews and favourites ----------------------------------------------

def user_favorites(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return social.user_favorites(t.favorites, _catalog(t))


def flag_favorites(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return social.flag_favorites(t.reviews, t.favorites)


def user_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return social.user_reviews(t.reviews, _catalog(t))


def insert_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept one review per user and product; accepted rows are appended to a
    new reviews table, refused ones come back with their reason."""
    t = ShopTables(spark, tables_dir)
    result = persist_table(spark, social.insert_reviews(t.reviews, t.accounts, _catalog(t)),
                           "insert_reviews", "requests")
    accepted = t.reviews.join(result.filter(F.col("outcome") == "accepted")
                              .select(F.col("review_id").alias("id")), "id", "left_semi")
    persist_table(spark, accepted, "insert_reviews", "reviews")
    return result


# ---- stock and after-sale ------------------------------------------------

def allocate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocate stock to orders in arrival order; writes remaining stock."""
    t = ShopTables(spark, tables_dir)
    outcomes, remaining = inv.allocate_orders(t.shop_orders, t.order_lines, _catalog(t), t.product_variants)
    persist_table(spark, remaining, "allocate_orders", "stock")
    return outcomes


def apply_stock_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply stock requests; writes final stock and a count per outcome."""
    t = ShopTables(spark, tables_dir)
    outcomes, stock, summary = inv.apply_stock_movements(t.shop_requests, _catalog(t), t.product_variants)
    stored = persist_table(spark, outcomes, "apply_stock_movements", "outcomes")
    persist_tables(spark, "apply_stock_movements", {"stock": stock, "summary": summary})
    return stored


def cancel_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancel pending orders; writes orders and lines without them and restored stock."""
    t = ShopTables(spark, tables_dir)
    result, kept_orders, kept_lines, restored = inv.cancel_orders(
        t.shop_requests, t.shop_orders, t.order_lines, _catalog(t), t.product_variants)
    stored = persist_table(spark, result, "cancel_orders", "outcomes")
    persist_tables(spark, "cancel_orders", {"orders": kept_orders, "order_lines": kept_lines,
                                            "restored_stock": restored})
    return stored


def request_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept whole return requests; writes lines with accepted returns marked."""
    t = ShopTables(spark, tables_dir)
    result, updated = inv.request_returns(t.shop_requests, t.shop_orders, t.order_lines)
    stored = persist_table(spark, result, "request_returns", "outcomes")
    persist_table(spark, updated, "request_returns", "order_lines")
    return stored


def decide_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide requested returns; writes decided lines and restocked main variants."""
    t = ShopTables(spark, tables_dir)
    result, updated, restocked = inv.decide_returns(t.shop_requests, t.shop_orders, t.order_lines, _catalog(t))
    stored = persist_table(spark, result, "decide_returns", "outcomes")
    persist_tables(spark, "decide_returns", {"order_lines": updated, "restocked": restocked})
    return stored


def mark_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark refunds; writes the updated orders and lines."""
    t = ShopTables(spark, tables_dir)
    result, upd_orders, upd_lines = inv.mark_refunds(t.shop_requests, t.shop_orders, t.order_lines)
    stored = persist_table(spark, result, "mark_refunds", "outcomes")
    persist_tables(spark, "mark_refunds", {"orders": upd_orders, "order_lines": upd_lines})
    return stored


def order_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply status updates; writes updated orders and the notification outbox."""
    t = ShopTables(spark, tables_dir)
    result, upd, outbox = inv.order_status_changes(t.shop_orders, t.shop_requests)
    stored = persist_table(spark, result, "order_status_changes", "outcomes")
    persist_tables(spark, "order_status_changes", {"orders": upd, "outbox": outbox})
    return stored


def process_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every request about an order, in one time order; writes the final orders, lines and notifications."""
    t = ShopTables(spark, tables_dir)
    results = persist_table(spark, req.process_requests(t.shop_requests, t.shop_orders, t.order_lines), "process_requests", "results")
    persist_tables(spark, "process_requests", {
        "orders": req.updated_orders(t.shop_orders, results), "order_lines": req.updated_lines(t.order_lines, results),
        "notifications": req.notifications(results)})
    return (results.filter(F.col("record") == "request")
            .select(F.col("id").alias("request_id"), "kind", "order_id", "outcome", "lines"))


# ---- payment events (batch) ----------------------------------------------

def parse_cart_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return pay.parse_cart_lines(pay.distinct_events(t.payment_events, [pay.CHECKOUT]))


def orders_from_checkouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build orders from checkouts; writes orders, lines and account links."""
    t = ShopTables(spark, tables_dir)
    lines, _ = pay.build_checkout_orders(pay.distinct_events(t.payment_events, [pay.CHECKOUT]),
                                         t.accounts, _catalog(t))
    stored = persist_table(spark, lines, "orders_from_checkouts", "order_lines")
    orders = stored.groupBy("order_number").agg(
        F.first("event_id").alias("event_id"), F.first("user_id").alias("user_id"),
        F.first("email").alias("email"), F.first("total_amount").alias("total_amount"),
        F.first("status").alias("status"), F.first("payment_status").alias("payment_status"),
        F.first("created").alias("created_at"), F.first("session_id").alias("session_id"))
    links = stored.filter("user_from_email").select("order_number", "user_id", "email").distinct()
    persist_tables(spark, "orders_from_checkouts", {"orders": orders, "account_links": links})
    return stored.select(*pay.ORDER_LINE_COLUMNS)


def dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkouts that build no order; also written as JSON files."""
    t = ShopTables(spark, tables_dir)
    dead = persist_table(spark, pay.dead_letters(t.payment_events, t.accounts, _catalog(t)),
                         "dead_letters", "dead_letters")
    from etalage.session import new_output_path
    dead.write.json(f"{new_output_path(spark, 'dead_letters')}/json")
    return dead


def correlate_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return pay.correlate_payments(t.payment_events, t.shop_orders).drop("created", "order_key")


def reconcile_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return pay.reconcile_payments(t.payment_events, t.shop_orders)


def payment_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final payment state per order number; writes it, and the orders table with it: stored orders updated, new ones added."""
    t = ShopTables(spark, tables_dir)
    state = persist_table(spark, pay.payment_state(pay.correlate_payments(t.payment_events, t.shop_orders), t.shop_orders),
                          "payment_state", "order_state")
    persist_table(spark, pay.with_payment_state(t.shop_orders, state), "payment_state", "orders")
    return state


# ---- payment events (streaming) ------------------------------------------

def ingest_payment_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the deliveries through the ingest job and return the routed table."""
    from etalage.session import new_output_path
    from etalage.streaming.payment_stream import PaymentEventIngest, event_stream, table_glob
    out = new_output_path(spark, "ingest_payment_events")
    job = PaymentEventIngest(spark, out)
    job.start(event_stream(spark, table_glob(tables_dir))).awaitTermination()
    job.write_route_tables(f"{out}/tables")
    return job.routed().select("event_id", "event_type", "created", "route", "order_number",
                               "deliveries", "first_received_at")


def order_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the deliveries into the live orders table and return its final state."""
    from etalage.session import new_output_path
    from etalage.streaming.payment_stream import OrderStateStream, event_stream, table_glob
    t = ShopTables(spark, tables_dir)
    job = OrderStateStream(spark, new_output_path(spark, "order_state_stream"), t.shop_orders,
                           t.accounts, _catalog(t))
    job.start(event_stream(spark, table_glob(tables_dir))).awaitTermination()
    return job.current()


def order_status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the status updates over the stored orders and return every order's final status."""
    from etalage.streaming.order_status_stream import OrderStatusStream, request_stream
    from etalage.streaming.payment_stream import table_glob
    job = OrderStatusStream(spark, new_output_path(spark, "order_status_stream"), ShopTables(spark, tables_dir).shop_orders)
    job.start(request_stream(spark, table_glob(tables_dir, "shop_requests"))).awaitTermination()
    return job.current()


def stock_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final stock per variant after every kind of movement; writes the ledger."""
    t = ShopTables(spark, tables_dir)
    ledger, levels = inv.stock_ledger(t.shop_orders, t.order_lines, t.shop_requests, _catalog(t),
                                      t.product_variants)
    persist_tables(spark, "stock_ledger", {"movements": levels})
    return persist_table(spark, ledger, "stock_ledger", "final_stock")


# ---- catalog maintenance -------------------------------------------------

def archive_seasonal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mnt.archive_seasonal(_catalog(ShopTables(spark, tables_dir),
                                         (F.col("store") == "sneakers") & (F.col("stock_status") == "seasonal")))


def purge_stale_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purge stale products; writes the catalog without them."""
    t = ShopTables(spark, tables_dir)
    cat_ = _catalog(t)
    purged = persist_table(spark, mnt.purge_stale_products(cat_, t.order_lines), "purge_stale_products", "purged")
    persist_table(spark, cat_.join(purged, ["store", "product_id"], "left_anti"), "purge_stale_products",
                  "catalog", partition_by=["store"])
    return purged


def lifecycle_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nightly cleanup; writes the cleaned catalog and counts per action."""
    t = ShopTables(spark, tables_dir)
    actions, cleaned = mnt.lifecycle_cleanup(_catalog(t), t.order_lines)
    stored = persist_table(spark, actions, "lifecycle_cleanup", "actions")
    persist_tables(spark, "lifecycle_cleanup", {
        "catalog": cleaned, "counts": stored.groupBy("action").agg(F.count(F.lit(1)).alias("products"))},
        partition_by={"catalog": ["store"]})
    return stored


def deletion_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return mnt.deletion_plan(_catalog(t), t.order_lines)


def cascade_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete brand 7's products and dependents; writes each remaining table."""
    t = ShopTables(spark, tables_dir)
    counts, remaining = mnt.cascade_delete(t.products, _catalog(t), t.product_variants, t.order_lines,
                                           t.reviews, t.favorites, brand_id=7)
    persist_tables(spark, "cascade_delete", remaining)
    return counts


def bulk_update_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature every product of brand 7; writes the updated catalog."""
    t = ShopTables(spark, tables_dir)
    changes, updated = mnt.bulk_update_brand(_catalog(t), t.brands, brand_id=7, featured=True)
    persist_table(spark, updated, "bulk_update_brand", "catalog", partition_by=["store"])
    return changes


def reprice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raise brand 7's prices by 10%; writes the catalog and variant rows."""
    t = ShopTables(spark, tables_dir)
    changes, new_catalog, new_rows = mnt.reprice(_catalog(t), t.brands, t.product_variants, brand_id=7, percent=10)
    persist_tables(spark, "reprice", {"catalog": new_catalog, "product_variants": new_rows})
    return changes


def replace_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace variant rows by each product's JSON set; writes the new rows table."""
    t = ShopTables(spark, tables_dir)
    counts, table = mnt.replace_variants(_catalog(t), t.product_variants)
    persist_table(spark, table, "replace_variants", "product_variants")
    return counts


def split_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move labelled main products to their stores; writes every new table."""
    t = ShopTables(spark, tables_dir)
    result, tables = mnt.split_catalog(_catalog(t), t.order_lines, t.reviews, t.favorites)
    persist_tables(spark, "split_catalog", tables, partition_by={"catalog": ["store"]})
    return result


def verify_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    result, _ = mnt.split_catalog(_catalog(t), t.order_lines, t.reviews, t.favorites)
    return mnt.verify_migration(result)


def validate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing rules per product; writes failing and valid products apart."""
    t = ShopTables(spark, tables_dir)
    cat_ = _catalog(t)
    failing = persist_table(spark, mnt.validate_products(cat_), "validate_products", "reasons")
    persist_tables(spark, "validate_products", {
        "quarantine": cat_.join(failing, ["store", "product_id"], "left_semi"),
        "valid": cat_.join(failing, ["store", "product_id"], "left_anti")})
    return failing


def normalize_brand_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mnt.normalize_brand_assets(ShopTables(spark, tables_dir).brands)


# ---- provider feed -------------------------------------------------------

def provider_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return prov.provider_feed(_catalog(t, prov.feed_condition()), t.brands, t.categories).select(*prov.FEED_COLUMNS)


# ---- files and copies ----------------------------------------------------

EXPORT_COLUMNS = ("store", "id", "name", "price", "images", "variants")


def export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write product columns as a headed CSV folder and return it read back."""
    t = ShopTables(spark, tables_dir)
    return files.export_csv(t.products, f"{new_output_path(spark, 'export_csv')}/products_csv", EXPORT_COLUMNS)


def copy_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy every shop table to a new folder and report both row counts."""
    t = ShopTables(spark, tables_dir)
    return files.copy_tables(spark, {n: t.read(n) for n in SHOP_TABLES}, new_output_path(spark, "copy_tables"))


def refresh_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot three reports for the as_of date into a new snapshot store."""
    t = ShopTables(spark, tables_dir)
    reports = {
        "monthly_sales": lambda: rep.monthly_sales(t.shop_orders),
        "customer_activity": lambda: rep.customer_activity(t.accounts, t.shop_orders),
        "category_sales": lambda: rep.category_sales(t.categories, _catalog(t), t.order_lines),
    }
    return files.refresh_snapshot(spark, f"{new_output_path(spark, 'refresh_snapshot')}/snapshots", reports)


def expire_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot the reports on three dates, then keep only those of the last 7 days."""
    t = ShopTables(spark, tables_dir)
    reports = {
        "monthly_sales": lambda: rep.monthly_sales(t.shop_orders),
        "customer_activity": lambda: rep.customer_activity(t.accounts, t.shop_orders),
        "category_sales": lambda: rep.category_sales(t.categories, _catalog(t), t.order_lines),
    }
    root = new_output_path(spark, "expire_snapshots")
    for day in ("2025-12-01 00:00:00", "2025-12-20 00:00:00", "2026-01-01 00:00:00"):
        files.refresh_snapshot(spark, f"{root}/snapshots", reports, as_of=day)
    return files.expire_snapshots(spark, f"{root}/snapshots", f"{root}/kept")


# ---- whole jobs ----------------------------------------------------------

def order_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link orphans, rebuild addresses, fill placeholders; writes a new orders table."""
    from etalage.plans.order_repair import repair_orders
    t = ShopTables(spark, tables_dir)
    repaired = persist_table(spark, repair_orders(t.shop_orders, t.accounts), "order_repair", "orders")
    return repaired.select(F.col("id").alias("order_id"), "user_id", "address_source")


def variant_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit, explode and rebuild variants; writes catalog, rows and audit."""
    from etalage.plans.variant_sync import sync_variants
    t = ShopTables(spark, tables_dir)
    result, tables = sync_variants(_catalog(t), t.product_variants)
    persist_tables(spark, "variant_sync", tables)
    return result


# ---- further shop reports ------------------------------------------------

def stock_status_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products marked in or out of stock against what their variants hold."""
    t = ShopTables(spark, tables_dir)
    return inv.stock_status_drift(_catalog(t), t.product_variants)


def return_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold and returned per product."""
    t = ShopTables(spark, tables_dir)
    return rep.return_rates(t.order_lines, _catalog(t))


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.customer_cohorts(ShopTables(spark, tables_dir).shop_orders)


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return rep.bought_together(t.order_lines, _catalog(t))


def edit_brand_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the brand-wide edits; writes the edited catalog and the repriced variant rows."""
    t = ShopTables(spark, tables_dir)
    changes, edited, rows = mnt.edit_brand_products(_catalog(t), t.brands, t.product_variants)
    persist_tables(spark, "edit_brand_products", {"catalog": edited, "product_variants": rows})
    return changes


def split_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variant rows for products moved to another store; writes the variant rows table with them."""
    t = ShopTables(spark, tables_dir)
    new, table = mnt.split_variants(_catalog(t), t.product_variants)
    persist_table(spark, table, "split_variants", "product_variants")
    return new


def parent_deletion_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return mnt.parent_deletion_plan(t.brands, t.accounts, _catalog(t), t.shop_orders)


def insert_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every favourite, account and code as an insert request; writes the accepted rows of each table."""
    t = ShopTables(spark, tables_dir)
    outcomes = persist_table(spark, inserts.insert_checked(t.favorites, t.accounts, t.discount_codes, _catalog(t)),
                             "insert_checked", "requests")
    accepted = outcomes.filter(F.col("outcome") == "accepted")
    persist_tables(spark, "insert_checked", {
        name: table.join(accepted.filter(F.col("table_name") == name).select(F.col("row_id").alias("id")), "id", "left_semi")
        for name, table in (("favorites", t.favorites), ("accounts", t.accounts), ("discount_codes", t.discount_codes))})
    return outcomes


# ---- editorial content, stock holds, change lists ------------------------

def match_collection_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carousel collections with missing brand ids filled by the editors' short list of name patterns."""
    t = ShopTables(spark, tables_dir)
    patterns = [r["name"] for r in t.editorial.filter(F.col("kind") == "brand_pattern").select("name").collect()]
    collections = t.editorial.filter(F.col("kind") == "collection").select("id", "name", "brand_id", "sort_order", "is_active")
    return cat.match_collection_brands(collections, t.brands, patterns)


def extract_archive_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One child row per archive entry that has an image."""
    archives = ShopTables(spark, tables_dir).editorial.filter(F.col("kind") == "archive")
    images = mnt.extract_archive_images(archives.select("id", F.array("image_path").alias("image_paths")))
    return persist_table(spark, images, "extract_archive_images", "archive_images")


def reservation_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live held quantity per variant; writes the holds with overdue ones expired."""
    holds, live = inv.reservation_status(ShopTables(spark, tables_dir).stock_reservations)
    persist_table(spark, holds, "reservation_status", "stock_reservations")
    return live


def apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every change to products and reviews; writes both tables as changed."""
    t = ShopTables(spark, tables_dir)
    order = F.struct("created_at", "id").alias("seq")
    change = [F.col("id").alias("change_id"), order, F.col("action").alias("op"), F.col("column_name").alias("column"),
              "value", "actor_id", "actor_is_admin"]

    def asked(table: str, *key) -> DataFrame:
        return t.record_changes.filter(F.col("table_name") == table).select(*change, *key)

    products, of_products = mnt.apply_changes(_catalog(t), asked("products", "store", "product_id"), ["store", "product_id"])
    reviews, of_reviews = mnt.apply_changes(t.reviews, asked("reviews", F.col("review_id").alias("id")), ["id"],
                                            owner_col="user_id", columns=["rating", "comment"])
    persist_tables(spark, "apply_changes", {"catalog": products, "reviews": reviews})
    return (of_products.select("change_id", F.lit("products").alias("table_name"), "outcome")
            .unionByName(of_reviews.select("change_id", F.lit("reviews").alias("table_name"), "outcome")))


def edit_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose variant arrays were edited, with their edits counted; writes the catalog and each edit's outcome."""
    t = ShopTables(spark, tables_dir)
    edits = t.record_changes.filter(F.col("table_name") == "variants").withColumnRenamed("action", "op")
    results = persist_table(spark, variant_edits.edit_variants(_catalog(t), edits), "edit_variants", "results")
    persist_tables(spark, "edit_variants", {
        "catalog": variant_edits.with_edited_variants(_catalog(t), results),
        "edits": results.filter(F.col("record") == "edit").select("id", "store", "product_id", "outcome")})
    return results.filter(F.col("record") == "product").select("store", "product_id", "edits", "applied", "variants")


def expand_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products created from templates; writes them, and the references that gave none with the reason."""
    t = ShopTables(spark, tables_dir)
    references = persist_table(spark, tpl.expand_references(t.product_templates, _catalog(t)), "expand_products", "references")
    return persist_table(spark, tpl.expand_products(t.product_templates, references, _catalog(t), t.brands),
                         "expand_products", "products")


def product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    changes = (t.record_changes.filter(F.col("table_name") == "products")
               .withColumnRenamed("action", "op").withColumnRenamed("column_name", "column"))
    return history.product_history(_catalog(t), changes)


def restock_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return inv.restock_plan(t.shop_orders, t.order_lines, _catalog(t), t.product_variants, t.stock_reservations)
