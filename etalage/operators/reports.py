"""Sales, customer and catalog reports.

All reports read whole tables and use Spark's partial + final aggregation, so
each shuffles only one row per group and map task. Money sums are exact
decimals. as_of replaces the wall clock; it defaults to 2026-01-01 00:00 UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from etalage.functions.columns import as_of_lit, money
from etalage.operators.orders import resolved_lines


def dashboard_totals(orders: DataFrame, products: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row: orders, distinct main-store products, accounts and revenue."""
    o = orders.agg(F.count(F.lit(1)).alias("order_count"),
                   F.coalesce(F.sum("total_amount"), F.lit(0)).alias("revenue"))
    # The other two totals are one-row aggregates, attached as scalar subqueries.
    products_main = (products.filter(F.col("store") == "main").agg(F.count_distinct("id")).scalar())
    users = accounts.agg(F.count(F.lit(1))).scalar()
    return o.select(F.col("order_count").cast("bigint"), products_main.cast("bigint").alias("product_count"),
                    users.cast("bigint").alias("user_count"), money(F.col("revenue")).alias("revenue"))


DASHBOARD_TOTALS_SQL = """
SELECT (SELECT count(*) FROM shop_orders) AS order_count,
       (SELECT count(DISTINCT id) FROM products WHERE store = 'main') AS product_count,
       (SELECT count(*) FROM accounts) AS user_count,
       (SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) FROM shop_orders) AS revenue
"""


def _month(col: str = "created_at"):
    return F.to_date(F.date_trunc("month", F.col(col)))


def monthly_sales(orders: DataFrame, as_of: str | None = None) -> DataFrame:
    """Orders, revenue and distinct customers per month since as_of - 12 months;
    only the 12 newest months are kept."""
    since = orders.filter(F.col("created_at") >= as_of_lit(as_of) - F.expr("INTERVAL 12 MONTHS"))
    per_month = since.groupBy(_month().alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        money(F.sum("total_amount")).alias("revenue"),
        F.count_distinct("user_id").alias("customers"))
    return per_month.orderBy(F.col("month").desc()).limit(12)


MONTHLY_SALES_SQL = """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS order_count,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue, count(DISTINCT user_id) AS customers
FROM shop_orders
WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 12 MONTH
GROUP BY 1 ORDER BY 1 DESC LIMIT 12
"""


def daily_sales(orders: DataFrame, start: str | None = None, end: str | None = None,
                as_of: str | None = None) -> DataFrame:
    """Order count and amount per day between inclusive timestamps
    (default: the 30 days before as_of)."""
    end_c = F.to_timestamp(F.lit(end)) if end else as_of_lit(as_of)
    start_c = F.to_timestamp(F.lit(start)) if start else as_of_lit(as_of) - F.expr("INTERVAL 30 DAYS")
    rows = orders.filter(F.col("created_at").between(start_c, end_c))
    return rows.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("order_count"), money(F.sum("total_amount")).alias("amount"))


DAILY_SALES_SQL = """
SELECT CAST(created_at AS DATE) AS day, count(*) AS order_count,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS amount
FROM shop_orders
WHERE created_at BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY
                     AND TIMESTAMPTZ '2026-01-01 00:00:00+00'
GROUP BY 1
"""


def weekly_sales(orders: DataFrame, as_of: str | None = None) -> DataFrame:
    """Revenue per day for orders since as_of - 7 days (no upper bound)."""
    rows = orders.filter(F.col("created_at") >= as_of_lit(as_of) - F.expr("INTERVAL 7 DAYS"))
    return rows.groupBy(F.to_date("created_at").alias("day")).agg(
        money(F.sum("total_amount")).alias("revenue"))


WEEKLY_SALES_SQL = """
SELECT CAST(created_at AS DATE) AS day, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM shop_orders WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 7 DAY
GROUP BY 1
"""


def customer_activity(accounts: DataFrame, orders: DataFrame, as_of: str | None = None) -> DataFrame:
    """Signups and distinct buyers per month over the last 12 months; months
    without a signup are dropped."""
    cutoff = as_of_lit(as_of) - F.expr("INTERVAL 12 MONTHS")
    signups = (accounts.filter(F.col("created_at") >= cutoff)
               .groupBy(_month().alias("month")).agg(F.count(F.lit(1)).alias("new_users")))
    buyers = (orders.filter((F.col("created_at") >= cutoff) & F.col("user_id").isNotNull())
              .groupBy(_month().alias("month")).agg(F.count_distinct("user_id").alias("active_users")))
    return (signups.join(buyers, "month", "left")
            .select("month", F.col("new_users").cast("bigint"),
                    F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users")))


CUSTOMER_ACTIVITY_SQL = """
WITH s AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS new_users
           FROM accounts WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 12 MONTH
           GROUP BY 1),
     b AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month,
                  count(DISTINCT user_id) AS active_users
           FROM shop_orders WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 12 MONTH
           GROUP BY 1)
SELECT s.month, s.new_users, coalesce(b.active_users, 0) AS active_users
FROM s LEFT JOIN b USING (month)
"""


def _main_lines(lines: DataFrame, catalog: DataFrame, product_cols: list[str]) -> DataFrame:
    """Order lines joined to their main-store product through product_id."""
    main = (catalog.filter(F.col("store") == "main")
            .select(F.col("product_id").alias("_pid"), *product_cols))
    return (lines.filter(F.col("product_id").isNotNull())
            .join(main, F.col("product_id") == F.col("_pid")).drop("_pid"))


def _sales_aggs():
    return [F.count_distinct("order_id").alias("order_count"),
            F.sum("quantity").alias("units"),
            F.sum(F.col("quantity") * F.col("price")).alias("revenue")]


def _zero_filled(dim: DataFrame, sales: DataFrame, key: str) -> DataFrame:
    joined = dim.join(sales, key, "left")
    return joined.select(
        *dim.columns,
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        money(F.coalesce("revenue", F.lit(0))).alias("revenue"))


def category_sales(categories: DataFrame, catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct orders, units and value per category (main-store lines only),
    unsold categories kept, ranked by value descending."""
    sales = (_main_lines(lines, catalog, ["category_id"])
             .groupBy("category_id").agg(*_sales_aggs()))
    dim = categories.select(F.col("id").alias("category_id"), "name")
    out = _zero_filled(dim, sales, "category_id")
    # The dimension is small and fixed, so one window over it is cheap.
    w = Window.orderBy(F.col("revenue").desc(), F.col("category_id").asc())
    return out.withColumn("position", F.row_number().over(w).cast("int"))


CATEGORY_SALES_SQL = """
WITH p AS (SELECT DISTINCT id, category_id FROM products WHERE store = 'main'),
     s AS (SELECT p.category_id, count(DISTINCT l.order_id) AS order_count, sum(l.quantity) AS units,
                  sum(l.quantity * l.price) AS revenue
           FROM order_lines l JOIN p ON l.product_id = p.id GROUP BY 1),
     o AS (SELECT c.id AS category_id, c.name, coalesce(s.order_count, 0) AS order_count,
                  coalesce(s.units, 0) AS units, CAST(coalesce(s.revenue, 0) AS DECIMAL(20,2)) AS revenue
           FROM categories c LEFT JOIN s ON s.category_id = c.id)
SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, category_id) AS INTEGER) AS position FROM o
"""


def brand_sales(brands: DataFrame, catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """As category_sales, per brand, matching the main product's brand text to
    the brand name exactly."""
    sales = (_main_lines(lines, catalog, [F.col("brand").alias("name")])
             .filter(F.col("name").isNotNull())
             .groupBy("name").agg(*_sales_aggs()))
    dim = brands.select(F.col("id").alias("brand_id"), "name")
    out = _zero_filled(dim, sales, "name").select(
        "brand_id", "name", "order_count", "units", "revenue")
    w = Window.orderBy(F.col("revenue").desc(), F.col("brand_id").asc())
    return out.withColumn("position", F.row_number().over(w).cast("int"))


BRAND_SALES_SQL = """
WITH p AS (SELECT DISTINCT id, brand FROM products WHERE store = 'main'),
     s AS (SELECT p.brand AS name, count(DISTINCT l.order_id) AS order_count, sum(l.quantity) AS units,
                  sum(l.quantity * l.price) AS revenue
           FROM order_lines l JOIN p ON l.product_id = p.id GROUP BY 1),
     o AS (SELECT b.id AS brand_id, b.name, coalesce(s.order_count, 0) AS order_count,
                  coalesce(s.units, 0) AS units, CAST(coalesce(s.revenue, 0) AS DECIMAL(20,2)) AS revenue
           FROM brands b LEFT JOIN s ON s.name = b.name)
SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, brand_id) AS INTEGER) AS position FROM o
"""


def order_link_stats(orders: DataFrame) -> DataFrame:
    """Linked versus orphan orders, their revenue, and the link rate in percent."""
    linked = F.col("user_id").isNotNull()
    t = orders.agg(
        F.count_if(linked).alias("linked"), F.count_if(~linked).alias("orphans"),
        F.coalesce(F.sum(F.when(linked, F.col("total_amount"))), F.lit(0)).alias("linked_revenue"),
        F.coalesce(F.sum(F.when(~linked, F.col("total_amount"))), F.lit(0)).alias("orphan_revenue"),
        F.count(F.lit(1)).alias("_all"))
    rate = F.when(F.col("_all") > 0, F.round(
        F.col("linked").cast("decimal(20,0)") * F.lit(100) / F.col("_all").cast("decimal(20,0)"), 1))
    return t.select(F.col("linked").cast("bigint"), F.col("orphans").cast("bigint"),
                    money(F.col("linked_revenue")).alias("linked_revenue"),
                    money(F.col("orphan_revenue")).alias("orphan_revenue"),
                    rate.cast("decimal(4,1)").alias("link_rate"))


ORDER_LINK_STATS_SQL = """
SELECT count(user_id) AS linked, count(*) - count(user_id) AS orphans,
       CAST(coalesce(sum(total_amount) FILTER (WHERE user_id IS NOT NULL), 0) AS DECIMAL(20,2)) AS linked_revenue,
       CAST(coalesce(sum(total_amount) FILTER (WHERE user_id IS NULL), 0) AS DECIMAL(20,2)) AS orphan_revenue,
       CASE WHEN count(*) > 0 THEN CAST(round(100.0 * count(user_id) / count(*), 1) AS DECIMAL(4,1)) END AS link_rate
FROM shop_orders
"""


def _ranked(top: DataFrame, order, name: str = "rank") -> DataFrame:
    # top is already cut to k rows, so this window sorts at most k rows.
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products(lines: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """The k main-store products with the most units sold."""
    units = (lines.filter(F.col("product_id").isNotNull()).groupBy("product_id")
             .agg(F.sum("quantity").cast("bigint").alias("units")))
    main = catalog.filter(F.col("store") == "main").select("product_id", "name")
    order = [F.col("units").desc(), F.col("product_id").asc()]
    top = units.join(main, "product_id").orderBy(*order).limit(k)
    return _ranked(top, order).select("rank", "product_id", "name", "units")


TOP_PRODUCTS_SQL = """
WITH u AS (SELECT product_id, sum(quantity) AS units FROM order_lines
           WHERE product_id IS NOT NULL GROUP BY 1),
     p AS (SELECT DISTINCT id, name FROM products WHERE store = 'main')
SELECT CAST(row_number() OVER (ORDER BY units DESC, product_id) AS INTEGER) AS rank,
       u.product_id, p.name, CAST(u.units AS BIGINT) AS units
FROM u JOIN p ON p.id = u.product_id ORDER BY units DESC, product_id LIMIT 5
"""


def top_category_products(lines: DataFrame, catalog: DataFrame, categories: DataFrame,
                          k: int = 10) -> DataFrame:
    """Global top (category name, product name) pairs by line count, with revenue."""
    joined = (_main_lines(lines, catalog, [F.col("name").alias("product"), "category_id"])
              .join(categories.select(F.col("id").alias("category_id"), F.col("name").alias("category")),
                    "category_id"))
    pairs = joined.groupBy("category", "product").agg(
        F.count(F.lit(1)).alias("line_count"),
        money(F.sum(F.col("quantity") * F.col("price"))).alias("revenue"))
    order = [F.col("line_count").desc(), F.col("category").asc(), F.col("product").asc()]
    top = pairs.orderBy(*order).limit(k)
    return _ranked(top, order).select("rank", "category", "product", "line_count", "revenue")


TOP_CATEGORY_PRODUCTS_SQL = """
WITH p AS (SELECT DISTINCT id, name, category_id FROM products WHERE store = 'main'),
     g AS (SELECT c.name AS category, p.name AS product, count(*) AS line_count,
                  CAST(sum(l.quantity * l.price) AS DECIMAL(20,2)) AS revenue
           FROM order_lines l JOIN p ON l.product_id = p.id JOIN categories c ON c.id = p.category_id
           GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY line_count DESC, category, product) AS INTEGER) AS rank, *
FROM g ORDER BY line_count DESC, category, product LIMIT 10
"""


def top_customers(accounts: DataFrame, orders: DataFrame, k: int = 5) -> DataFrame:
    """The k accounts with the most orders, with their total spent."""
    per_user = (orders.filter(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("order_count"),
                     money(F.sum("total_amount")).alias("total_spent")))
    named = per_user.join(accounts.select(F.col("id").alias("user_id"), "username"), "user_id")
    order = [F.col("order_count").desc(), F.col("user_id").asc()]
    return _ranked(named.orderBy(*order).limit(k), order).select(
        "rank", "user_id", "username", "order_count", "total_spent")


TOP_CUSTOMERS_SQL = """
WITH u AS (SELECT user_id, count(*) AS order_count, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_spent
           FROM shop_orders WHERE user_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY order_count DESC, user_id) AS INTEGER) AS rank,
       u.user_id, a.username, u.order_count, u.total_spent
FROM u JOIN accounts a ON a.id = u.user_id ORDER BY order_count DESC, user_id LIMIT 5
"""


def recent_orders(orders: DataFrame, accounts: DataFrame, k: int = 5) -> DataFrame:
    """The k newest orders with their account username; guests kept."""
    order = [F.col("created_at").desc_nulls_last(), F.col("order_id").desc()]
    top = (orders.select(F.col("id").alias("order_id"), "order_number", "user_id",
                         "total_amount", "status", "created_at")
           .orderBy(*order).limit(k))
    named = top.join(accounts.select(F.col("id").alias("user_id"), "username"), "user_id", "left")
    return _ranked(named, order).select("rank", "order_id", "order_number", "username",
                                        "total_amount", "status", "created_at")


RECENT_ORDERS_SQL = """
WITH t AS (SELECT id AS order_id, order_number, user_id, total_amount, status, created_at
           FROM shop_orders ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY t.created_at DESC NULLS LAST, t.order_id DESC) AS INTEGER) AS rank,
       t.order_id, t.order_number, a.username, t.total_amount, t.status, t.created_at
FROM t LEFT JOIN accounts a ON a.id = t.user_id
"""


def return_rates(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per product with order lines: units sold, units in approved and in pending
    returns, and the approved share of units in percent (one decimal)."""
    from etalage.operators.orders import resolved_lines
    ln = resolved_lines(lines).filter(F.col("line_store").isNotNull())
    per = ln.groupBy(F.col("line_store").alias("store"), F.col("line_product_id").alias("product_id")).agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.coalesce(F.sum(F.when(F.col("return_status") == "approved", F.col("return_quantity"))), F.lit(0))
        .cast("bigint").alias("units_returned"),
        F.coalesce(F.sum(F.when(F.col("return_status") == "requested", F.col("return_quantity"))), F.lit(0))
        .cast("bigint").alias("units_pending"))
    rate = F.when(F.col("units_sold") > 0, F.round(
        F.col("units_returned").cast("decimal(20,0)") * F.lit(100) / F.col("units_sold").cast("decimal(20,0)"), 1))
    return (per.join(catalog.select("store", "product_id", "name"), ["store", "product_id"], "left")
            .select("store", "product_id", "name", "units_sold", "units_returned", "units_pending",
                    rate.cast("decimal(5,1)").alias("return_rate")))


RETURN_RATES_SQL = """
WITH catalog AS (SELECT DISTINCT ON (store, id) *, id AS product_id FROM products),
     l AS (SELECT *, CASE WHEN product_id IS NOT NULL THEN 'main' WHEN corner_product_id IS NOT NULL THEN 'corner'
                          WHEN sneakers_product_id IS NOT NULL THEN 'sneakers'
                          WHEN kids_product_id IS NOT NULL THEN 'kids' END AS s,
                     coalesce(product_id, corner_product_id, sneakers_product_id, kids_product_id) AS p
           FROM (SELECT DISTINCT ON (id) * FROM order_lines)),
     g AS (SELECT s AS store, p AS product_id, sum(quantity) AS units_sold,
                  coalesce(sum(return_quantity) FILTER (WHERE return_status = 'approved'), 0) AS units_returned,
                  coalesce(sum(return_quantity) FILTER (WHERE return_status = 'requested'), 0) AS units_pending
           FROM l WHERE s IS NOT NULL GROUP BY ALL)
SELECT g.store, g.product_id, c.name, CAST(units_sold AS BIGINT) AS units_sold,
       CAST(units_returned AS BIGINT) AS units_returned, CAST(units_pending AS BIGINT) AS units_pending,
       CASE WHEN units_sold > 0 THEN CAST(round(100.0 * units_returned / units_sold, 1) AS DECIMAL(5,1)) END
         AS return_rate
FROM g LEFT JOIN catalog c USING (store, product_id)
"""


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Buyers, orders and revenue per month of a customer's first order and months since.

    Orders are first summed per customer and month, so the window that finds a
    customer's first month sees one row per month, however many orders they placed.
    """
    monthly = (orders.filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
               .groupBy("user_id", F.trunc(F.to_date("created_at"), "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_revenue")))
    months = F.year("month") * 12 + F.month("month") - F.year("cohort_month") * 12 - F.month("cohort_month")
    cohorts = (monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
               .groupBy("cohort_month", months.cast("int").alias("month_offset"))
               .agg(F.count(F.lit(1)).alias("customers"), F.sum("_orders").alias("orders"),
                    money(F.sum("_revenue")).alias("revenue")))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "month_offset", size.alias("cohort_size"), "customers", "orders", "revenue")


CUSTOMER_COHORTS_SQL = """
WITH o AS (SELECT user_id, date_trunc('month', created_at)::DATE AS m, total_amount FROM shop_orders
           WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
     c AS (SELECT user_id, min(m) AS cohort_month FROM o GROUP BY user_id),
     n AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS month_offset, cohort_size,
       count(DISTINCT user_id) AS customers, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM o JOIN c USING (user_id) JOIN n USING (cohort_month) GROUP BY ALL
"""


def bought_together(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pairs of products that share orders, with how much more often than chance (lift).

    A product counts once per order. Lines that name no catalog product or no order are left out.
    """
    keys = catalog.select(F.col("store").alias("line_store"), F.col("product_id").alias("line_product_id"))
    baskets = (resolved_lines(lines).filter(F.col("order_id").isNotNull())
               .join(keys, ["line_store", "line_product_id"], "left_semi")
               .select("order_id", F.struct(F.col("line_store").alias("store"),
                                            F.col("line_product_id").alias("product_id")).alias("item")).distinct())
    sold = baskets.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.count_distinct("order_id")).scalar()
    pairs = (baskets.select("order_id", F.col("item").alias("a"))
             .join(baskets.select("order_id", F.col("item").alias("b")), "order_id").filter(F.col("a") < F.col("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_both")))
    counted = (pairs.join(sold.select(F.col("item").alias("a"), F.col("n").alias("orders_a")), "a")
               .join(sold.select(F.col("item").alias("b"), F.col("n").alias("orders_b")), "b"))
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return counted.select(F.col("a.store").alias("store_a"), F.col("a.product_id").alias("product_a"),
                          F.col("b.store").alias("store_b"), F.col("b.product_id").alias("product_b"),
                          "orders_both", "orders_a", "orders_b",
                          (F.col("orders_both").cast("double") * total / chance).alias("lift"))


BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT order_id,
                  CASE WHEN product_id IS NOT NULL THEN 'main' WHEN corner_product_id IS NOT NULL THEN 'corner'
                       WHEN sneakers_product_id IS NOT NULL THEN 'sneakers'
                       WHEN kids_product_id IS NOT NULL THEN 'kids' END AS store,
                  coalesce(product_id, corner_product_id, sneakers_product_id, kids_product_id) AS pid FROM order_lines),
     b AS (SELECT * FROM l WHERE order_id IS NOT NULL AND (store, pid) IN (SELECT (store, id) FROM products)),
     n AS (SELECT store, pid, count(*) AS n FROM b GROUP BY ALL),
     p AS (SELECT x.store AS sa, x.pid AS pa, y.store AS sb, y.pid AS pb, count(*) AS both_n
           FROM b x JOIN b y ON x.order_id = y.order_id AND (x.store < y.store OR (x.store = y.store AND x.pid < y.pid))
           GROUP BY ALL)
SELECT sa AS store_a, pa AS product_a, sb AS store_b, pb AS product_b, both_n AS orders_both, na.n AS orders_a,
       nb.n AS orders_b, both_n::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (na.n::DOUBLE * nb.n) AS lift
FROM p JOIN n na ON na.store = sa AND na.pid = pa JOIN n nb ON nb.store = sb AND nb.pid = pb
"""
