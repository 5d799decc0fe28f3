"""Order jobs: line resolution, nesting, search, repair, checks and pricing.

An order line carries one nullable product key per store; the first non-null
key (main, corner, sneakers, kids) names the line's (store, product_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etalage.functions.columns import as_of_lit, cents, first_non_empty, money, non_empty, strip_ws
from etalage.functions.ranking import add_positions, time_bucket
from etalage.functions.variants import variant_info_fields

# Line columns holding a product key, in resolution order, with their store.
LINE_STORE_KEYS = (("product_id", "main"), ("corner_product_id", "corner"),
                   ("sneakers_product_id", "sneakers"), ("kids_product_id", "kids"))
# Allowed order statuses and payment statuses.
ORDER_STATUSES = ("pending", "processing", "completed", "shipped", "delivered", "cancelled")
PAYMENT_STATUSES = ("pending", "completed", "failed", "refunded", "paid", "authorized")
# Notification settings given to accounts that have none.
DEFAULT_NOTIFICATION_SETTINGS = '{"email":true,"push":false,"marketing":false,"security":true}'
# Placeholder address written when no real address can be found.
PLACEHOLDER_ADDRESS = "Non spécifiée"
# Shipping prices in cents and the subtotal above which shipping is free.
SHIPPING_CENTS = {"standard": 800, "express": 1500, "pickup": 0}
FREE_SHIPPING_ABOVE_CENTS = {"standard": 5000, "express": 10000}


def line_store() -> Column:
    expr = F.lit(None).cast("string")
    for col, store in reversed(LINE_STORE_KEYS):
        expr = F.when(F.col(col).isNotNull(), F.lit(store)).otherwise(expr)
    return expr


def line_product_id() -> Column:
    return F.coalesce(*[F.col(c) for c, _ in LINE_STORE_KEYS])


def resolved_lines(lines: DataFrame) -> DataFrame:
    """Distinct order lines with (store, product_id) and variant size and colour."""
    size, color = variant_info_fields(F.col("variant_info"))
    return (lines.dropDuplicates(["id"])
            .withColumn("line_store", line_store())
            .withColumn("line_product_id", line_product_id())
            .withColumn("size", size).withColumn("color", color))


def resolve_item_store(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    keys = catalog.select(F.col("store").alias("_s"), F.col("product_id").alias("_p"),
                          F.lit(True).alias("_found"))
    r = resolved_lines(lines)
    return (r.join(keys, (r["line_store"] == keys["_s"]) & (r["line_product_id"] == keys["_p"]), "left")
            .select(F.col("id").alias("line_id"), "order_id", F.col("line_store").alias("store"),
                    F.col("line_product_id").alias("product_id"),
                    F.coalesce("_found", F.lit(False)).alias("found")))


ITEM_FIELDS = ("id", "store", "product_id", "product_name", "quantity", "price",
               "return_status", "return_quantity", "is_refunded")


def orders_with_items(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order with the sorted array of its distinct lines ([] when none)."""
    r = resolved_lines(lines).select(
        "order_id", F.struct(F.col("id"), F.col("line_store").alias("store"),
                             F.col("line_product_id").alias("product_id"), "product_name",
                             "quantity", "price", "return_status", "return_quantity",
                             "is_refunded").alias("item"))
    nested = r.groupBy("order_id").agg(F.array_sort(F.collect_list("item")).alias("_items"))
    joined = orders.select(F.col("id").alias("order_id"), "order_number").join(nested, "order_id", "left")
    item_type = "array<struct<id:bigint,store:string,product_id:bigint,product_name:string," \
                "quantity:int,price:decimal(10,2),return_status:string,return_quantity:int," \
                "is_refunded:boolean>>"
    items = F.coalesce(F.col("_items"), F.array().cast(item_type)).cast(item_type)
    return joined.select("order_id", "order_number", F.size(items).cast("int").alias("item_count"),
                         items.alias("items"))


def line_totals(lines: DataFrame) -> DataFrame:
    """Per order: distinct line count and sum of quantity * price."""
    return (lines.dropDuplicates(["id"]).groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("item_count"),
                 F.sum(F.col("quantity") * F.col("price")).alias("line_total")))


def search_orders(orders: DataFrame, lines: DataFrame, accounts: DataFrame,
                  term: str = "ord-17") -> DataFrame:
    """Orders matching term (case-insensitive substring of number, emails,
    statuses, shipping method or code; or id prefix), newest first, with totals."""
    t = F.lower(F.lit(term))
    acc = accounts.select(F.col("id").alias("user_id"), "username", F.col("email").alias("account_email"))
    o = orders.join(acc, "user_id", "left")
    fields = [F.col("order_number"), F.col("account_email"), F.col("shipping_info.email"),
              F.col("status"), F.col("payment_status"), F.col("shipping_method"), F.col("discount_code")]
    match = F.lit(False)
    for f in fields:
        match = match | F.coalesce(F.lower(f).contains(t), F.lit(False))
    match = match | F.col("id").cast("string").startswith(F.lit(term))
    hits = o.filter(match).select(F.col("id").alias("order_id"), "order_number", "username", "created_at")
    totals = line_totals(lines)
    joined = hits.join(totals, "order_id", "left").select(
        "order_id", "order_number", "username", "created_at",
        F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
        money(F.coalesce("line_total", F.lit(0))).alias("line_total"))
    ordered = add_positions(joined, [F.col("created_at").desc_nulls_last(), F.col("order_id").asc()],
                            time_bucket(F.col("created_at"), descending=True))
    return ordered.select("position", "order_id", "order_number", "username", "item_count", "line_total")


def best_email() -> Column:
    return first_non_empty(F.col("shipping_info.email"), F.col("payment_data.customerEmail"),
                           F.col("customer_info.email"))


def accounts_by_email(accounts: DataFrame) -> DataFrame:
    """Lowest account id per exact email text."""
    return accounts.groupBy(F.col("email").alias("_email")).agg(F.min("id").alias("_uid"))


def link_orphan_orders(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Orphan orders (null user_id) with their first email and the account it names."""
    orphans = orders.filter(F.col("user_id").isNull()).select(
        F.col("id").alias("order_id"), best_email().alias("email"))
    return (orphans.join(accounts_by_email(accounts), F.col("email") == F.col("_email"), "left")
            .select("order_id", "email", F.col("_uid").alias("user_id")))


def fill_orphan_users(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """orders with user_id filled for orphans linked by email."""
    links = link_orphan_orders(orders, accounts).select(
        F.col("order_id").alias("id"), F.col("user_id").alias("_linked"))
    return (orders.join(links, "id", "left")
            .withColumn("user_id", F.coalesce(F.col("user_id"), F.col("_linked")))
            .drop("_linked").select(*orders.columns))


def audit_order_emails(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Orphans with their best email, and linked orders whose shipping email
    differs from the account's (exact comparison)."""
    base = orders.select(F.col("id").alias("order_id"), "user_id",
                         F.col("shipping_info.email").alias("_ship"), best_email().alias("best_email"))
    orphans = base.filter(F.col("user_id").isNull()).select(
        "order_id", F.lit("orphan").alias("kind"), "best_email",
        F.lit(None).cast("string").alias("account_email"))
    acc = accounts.select(F.col("id").alias("user_id"), F.col("email").alias("account_email"))
    mism = (base.join(acc, "user_id")
            .filter(F.col("_ship").isNotNull() & (F.col("_ship") != F.col("account_email")))
            .select("order_id", F.lit("mismatch").alias("kind"), "best_email", "account_email"))
    return orphans.unionByName(mism)


def _complete(addr: Column) -> Column:
    return F.coalesce(
        (strip_ws(addr["line1"]) != "") & (strip_ws(addr["city"]) != "")
        & (strip_ws(addr["postal_code"]) != ""), F.lit(False))


def needs_address_repair() -> Column:
    return (F.col("shipping_info").isNull()
            | ~F.coalesce(F.col("shipping_info.hasAddress"), F.lit(False))
            | ~F.coalesce(F.col("shipping_info.isValid"), F.lit(False)))


def repair_addresses(orders: DataFrame) -> DataFrame:
    """Rebuild missing or invalid addresses from customer_info, else payment_data."""
    cust, pay = F.col("customer_info.address"), F.col("payment_data.customerAddress")
    source = F.when(_complete(cust), F.lit("customer_info")).when(_complete(pay), F.lit("payment_data"))
    chosen = F.when(F.col("source") == "customer_info", cust).when(F.col("source") == "payment_data", pay)
    return (orders.filter(needs_address_repair())
            .select(F.col("id").alias("order_id"), "customer_info", "payment_data", source.alias("source"))
            .select("order_id", "source", chosen["line1"].alias("address"), chosen["city"].alias("city"),
                    chosen["postal_code"].alias("postal_code"), chosen["country"].alias("country"),
                    F.col("source").isNotNull().alias("repaired")))


def default_addresses(orders: DataFrame) -> DataFrame:
    """Orders left without a valid address get forced flags and a placeholder."""
    unrepaired = repair_addresses(orders).filter(~F.col("repaired")).select(F.col("order_id").alias("id"))
    gaps = orders.filter(non_empty(F.col("shipping_info.addressType")).isNull()
                         | non_empty(F.col("shipping_info.address")).isNull()).select("id")
    targets = unrepaired.unionByName(gaps).distinct()
    rows = orders.join(targets, "id", "left_semi")
    return rows.select(
        F.col("id").alias("order_id"),
        F.coalesce(non_empty(F.col("shipping_info.address")), F.lit(PLACEHOLDER_ADDRESS)).alias("address"),
        F.coalesce(non_empty(F.col("shipping_info.deliveryType")), F.lit("standard")).alias("delivery_type"),
        F.lit("shipping").alias("address_type"), F.lit(True).alias("has_address"),
        F.lit(True).alias("is_valid"), F.lit(True).alias("imputed"))


def backfill_defaults(catalog: DataFrame, orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per default filled: labels, order numbers, notification settings, stock status."""
    key = F.concat_ws(":", F.col("store"), F.col("product_id").cast("string"))
    labels = catalog.filter((F.col("store") == "main") & F.col("store_type").isNull()).select(
        F.lit("products").alias("table_name"), key.alias("row_key"),
        F.lit("store_type").alias("column_name"), F.lit("adult").alias("value"))
    id_text = F.col("id").cast("string")
    number = F.concat(F.lit("ORDER-"), F.when(F.length(id_text) >= 8, id_text).otherwise(F.lpad(id_text, 8, "0")))
    numbers = orders.filter(F.col("order_number").isNull()).select(
        F.lit("shop_orders").alias("table_name"), id_text.alias("row_key"),
        F.lit("order_number").alias("column_name"), number.alias("value"))
    settings = accounts.filter(F.col("notification_settings").isNull()).select(
        F.lit("accounts").alias("table_name"), id_text.alias("row_key"),
        F.lit("notification_settings").alias("column_name"),
        F.lit(DEFAULT_NOTIFICATION_SETTINGS).alias("value"))
    stock = catalog.filter(F.col("stock_status").isNull()).select(
        F.lit("products").alias("table_name"), key.alias("row_key"),
        F.lit("stock_status").alias("column_name"), F.lit("in_stock").alias("value"))
    return labels.unionByName(numbers).unionByName(settings).unionByName(stock)


def _unique_violations(df: DataFrame, col: str) -> DataFrame:
    return (df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1).agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("bad_rows")))


def _fk_violations(df: DataFrame, col: str, parent: DataFrame, parent_col: str,
                   nulls_ok: bool) -> DataFrame:
    rows = df.filter(F.col(col).isNotNull()) if nulls_ok else df
    keys = parent.select(F.col(parent_col).alias("_k")).distinct()
    return (rows.join(keys, F.col(col) == F.col("_k"), "left_anti")
            .agg(F.count(F.lit(1)).cast("bigint").alias("bad_rows")))


def check_constraints(orders: DataFrame, lines: DataFrame, reviews: DataFrame,
                      codes: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Rows breaking each rule of the shop tables; every rule listed, zeros kept.

    Row rules of one table are counted in a single pass over it; unique rules
    group by the value, and foreign keys are anti-joins to the parent keys.
    """
    def bad(cond: Column) -> Column:
        return F.count_if(F.coalesce(cond, F.lit(False)))

    def stacked(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
        counts = df.agg(*[bad(c).cast("bigint").alias(n) for n, c in rules.items()])
        pairs = ", ".join(f"'{n}', `{n}`" for n in rules)
        return counts.selectExpr(f"'{table}' AS table_name", f"stack({len(rules)}, {pairs}) AS (rule, bad_rows)")

    def tag(df: DataFrame, table: str, rule: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "bad_rows")

    parts = [
        stacked(orders, "shop_orders", {
            "status_enum": ~F.col("status").isin(*ORDER_STATUSES),
            "payment_status_enum": ~F.col("payment_status").isin(*PAYMENT_STATUSES),
            "order_number_not_null": F.col("order_number").isNull()}),
        tag(_unique_violations(orders, "order_number"), "shop_orders", "order_number_unique"),
        stacked(reviews, "reviews", {"rating_range": ~F.col("rating").between(1, 5)}),
        stacked(codes, "discount_codes", {"type_enum": ~F.col("type").isin("percentage", "fixed")}),
        tag(_unique_violations(codes, "code"), "discount_codes", "code_unique"),
        stacked(lines, "order_lines", {"quantity_positive": F.col("quantity") <= 0}),
        tag(_fk_violations(lines, "order_id", orders, "id", nulls_ok=False), "order_lines", "order_id_fk"),
        tag(_fk_violations(products, "category_id", categories, "id", nulls_ok=True), "products",
            "category_id_fk"),
        stacked(products, "products", {"price_positive": F.col("price") <= 0}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cart_subtotals(orders: DataFrame, lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per order: pricing status and subtotal in cents at catalog prices."""
    r = resolved_lines(lines).select("order_id", "quantity", "line_store", "line_product_id")
    prices = catalog.select(F.col("store").alias("line_store"), F.col("product_id").alias("line_product_id"),
                            F.col("price").alias("_cat_price"), F.col("active").alias("_active"))
    priced = r.join(prices, ["line_store", "line_product_id"], "left")
    per_order = priced.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.bool_or(F.col("_cat_price").isNull() | ~F.coalesce(F.col("_active"), F.lit(False))).alias("_bad"),
        F.sum(F.col("quantity") * F.col("_cat_price")).alias("_subtotal"))
    o = orders.select(F.col("id").alias("order_id"), "shipping_method", "discount_code", "created_at")
    joined = o.join(per_order, "order_id", "left")
    status = (F.when(F.col("_lines").isNull(), F.lit("empty"))
              .when(F.col("_bad"), F.lit("unknown_product")).otherwise(F.lit("priced")))
    return joined.select("order_id", "shipping_method", "discount_code", "created_at",
                         status.alias("status"),
                         F.when(status == "priced", cents(F.col("_subtotal"))).alias("subtotal_cents"))


def apply_discounts(subtotals: DataFrame, codes: DataFrame) -> DataFrame:
    """Discount per order carrying a code: an active code unexpired at the order
    date gives a rounded percentage or a fixed amount capped at the subtotal."""
    with_code = subtotals.filter(F.col("discount_code").isNotNull())
    c = codes.select(F.col("id").alias("_cid"), F.col("code").alias("_code"), F.col("type").alias("_type"),
                     F.col("value").alias("_value"), F.col("active").alias("_active"),
                     F.col("expires_at").alias("_expires"))
    cond = ((F.col("discount_code") == F.col("_code")) & (F.col("_active") == F.lit(True))
            & (F.col("_expires") > F.col("created_at")))
    matched = (with_code.join(c, cond, "left")
               .groupBy("order_id", "discount_code", "subtotal_cents")
               .agg(F.min_by(F.struct("_cid", "_type", "_value"), "_cid").alias("_m")))
    pct = F.round(F.col("subtotal_cents").cast("decimal(20,0)") * F.col("_m._value") / F.lit(100), 0)
    fixed = F.least(F.col("_m._value") * F.lit(100), F.col("subtotal_cents").cast("decimal(20,0)"))
    amount = F.when(F.col("_m._type") == "percentage", pct).when(F.col("_m._type") == "fixed", fixed)
    applied = F.col("_m._cid").isNotNull() & F.col("subtotal_cents").isNotNull() & amount.isNotNull()
    return matched.select(
        "order_id", F.col("discount_code").alias("code"), F.col("_m._cid").alias("code_id"),
        F.when(applied, amount.cast("bigint")).otherwise(F.lit(0)).cast("bigint").alias("discount_cents"),
        applied.alias("applied"))


def codes_with_usage(codes: DataFrame, discounts: DataFrame) -> DataFrame:
    """discount_codes with usage_count raised by the applied uses of each code."""
    uses = (discounts.filter("applied").groupBy(F.col("code_id").alias("id"))
            .agg(F.count(F.lit(1)).alias("_uses")))
    return (codes.join(uses, "id", "left")
            .withColumn("usage_count", (F.coalesce("usage_count", F.lit(0))
                                        + F.coalesce("_uses", F.lit(0))).cast("int"))
            .drop("_uses").select(*codes.columns))


def shipping_cents(method: Column, subtotal: Column) -> Column:
    return (F.when(method == "pickup", F.lit(0))
            .when(method == "express", F.when(subtotal > FREE_SHIPPING_ABOVE_CENTS["express"], 0)
                  .otherwise(SHIPPING_CENTS["express"]))
            .otherwise(F.when(subtotal > FREE_SHIPPING_ABOVE_CENTS["standard"], 0)
                       .otherwise(SHIPPING_CENTS["standard"]))).cast("bigint")


def price_carts(orders: DataFrame, lines: DataFrame, catalog: DataFrame, codes: DataFrame) -> DataFrame:
    """Each order priced as a cart: subtotal, shipping, discount and total in cents."""
    subtotals = cart_subtotals(orders, lines, catalog)
    discounts = apply_discounts(subtotals, codes).select("order_id", F.col("discount_cents").alias("_disc"))
    joined = subtotals.join(discounts, "order_id", "left")
    priced = F.col("status") == "priced"
    ship = shipping_cents(F.col("shipping_method"), F.col("subtotal_cents"))
    disc = F.coalesce(F.col("_disc"), F.lit(0)).cast("bigint")
    return joined.select(
        "order_id", "status", "subtotal_cents",
        F.when(priced, ship).alias("shipping_cents"),
        F.when(priced, disc).alias("discount_cents"),
        F.when(priced, F.col("subtotal_cents") + ship - disc).alias("total_cents"))


# Reference SQL (DuckDB, over the raw tables) for the order jobs.
_LINE_STORE_SQL = """CASE WHEN product_id IS NOT NULL THEN 'main' WHEN corner_product_id IS NOT NULL THEN 'corner'
 WHEN sneakers_product_id IS NOT NULL THEN 'sneakers' WHEN kids_product_id IS NOT NULL THEN 'kids' END"""
_LINE_PID_SQL = "coalesce(product_id, corner_product_id, sneakers_product_id, kids_product_id)"
_BEST_EMAIL_SQL = ("coalesce(nullif(shipping_info.email, ''), nullif(payment_data.customerEmail, ''), "
                   "nullif(customer_info.email, ''))")

RESOLVE_ITEM_STORE_SQL = f"""
WITH l AS (SELECT DISTINCT ON (id) * FROM order_lines),
     r AS (SELECT id AS line_id, order_id, {_LINE_STORE_SQL} AS store, {_LINE_PID_SQL} AS product_id FROM l),
     k AS (SELECT DISTINCT store, id FROM products)
SELECT r.line_id, r.order_id, r.store, r.product_id,
       EXISTS (SELECT 1 FROM k WHERE k.store = r.store AND k.id = r.product_id) AS found
FROM r
"""

LINK_ORPHAN_ORDERS_SQL = f"""
WITH o AS (SELECT id AS order_id, {_BEST_EMAIL_SQL} AS email FROM shop_orders WHERE user_id IS NULL),
     a AS (SELECT email, min(id) AS uid FROM accounts GROUP BY email)
SELECT o.order_id, o.email, a.uid AS user_id FROM o LEFT JOIN a ON a.email = o.email
"""

AUDIT_ORDER_EMAILS_SQL = f"""
SELECT id AS order_id, 'orphan' AS kind, {_BEST_EMAIL_SQL} AS best_email, CAST(NULL AS VARCHAR) AS account_email
FROM shop_orders WHERE user_id IS NULL
UNION ALL
SELECT o.id, 'mismatch', {_BEST_EMAIL_SQL.replace('shipping_info', 'o.shipping_info')
                          .replace('payment_data', 'o.payment_data').replace('customer_info', 'o.customer_info')},
       a.email
FROM shop_orders o JOIN accounts a ON a.id = o.user_id
WHERE o.shipping_info.email IS NOT NULL AND o.shipping_info.email <> a.email
"""

_COMPLETE = ("(coalesce(regexp_replace({a}.line1, '^\\\\s+|\\\\s+$', '', 'g') <> '', false) AND "
             "coalesce(regexp_replace({a}.city, '^\\\\s+|\\\\s+$', '', 'g') <> '', false) AND "
             "coalesce(regexp_replace({a}.postal_code, '^\\\\s+|\\\\s+$', '', 'g') <> '', false))")

REPAIR_ADDRESSES_SQL = """
WITH n AS (SELECT id, customer_info.address AS ca, payment_data.customerAddress AS pa FROM shop_orders
           WHERE shipping_info IS NULL OR NOT coalesce(shipping_info.hasAddress, false)
              OR NOT coalesce(shipping_info.isValid, false)),
     s AS (SELECT id, ca, pa, CASE WHEN """ + _COMPLETE.format(a="ca") + """ THEN 'customer_info'
                                   WHEN """ + _COMPLETE.format(a="pa") + """ THEN 'payment_data' END AS source FROM n)
SELECT id AS order_id, source,
       CASE source WHEN 'customer_info' THEN ca.line1 WHEN 'payment_data' THEN pa.line1 END AS address,
       CASE source WHEN 'customer_info' THEN ca.city WHEN 'payment_data' THEN pa.city END AS city,
       CASE source WHEN 'customer_info' THEN ca.postal_code WHEN 'payment_data' THEN pa.postal_code END AS postal_code,
       CASE source WHEN 'customer_info' THEN ca.country WHEN 'payment_data' THEN pa.country END AS country,
       source IS NOT NULL AS repaired
FROM s
"""

DEFAULT_ADDRESSES_SQL = """
WITH n AS (SELECT id, customer_info.address AS ca, payment_data.customerAddress AS pa FROM shop_orders
           WHERE shipping_info IS NULL OR NOT coalesce(shipping_info.hasAddress, false)
              OR NOT coalesce(shipping_info.isValid, false)),
     unrepaired AS (SELECT id FROM n WHERE NOT (""" + _COMPLETE.format(a="ca") + """)
                                         AND NOT (""" + _COMPLETE.format(a="pa") + """)),
     gaps AS (SELECT id FROM shop_orders WHERE nullif(shipping_info.addressType, '') IS NULL
                                            OR nullif(shipping_info.address, '') IS NULL),
     t AS (SELECT id FROM unrepaired UNION SELECT id FROM gaps)
SELECT o.id AS order_id, coalesce(nullif(o.shipping_info.address, ''), 'Non spécifiée') AS address,
       coalesce(nullif(o.shipping_info.deliveryType, ''), 'standard') AS delivery_type,
       'shipping' AS address_type, true AS has_address, true AS is_valid, true AS imputed
FROM shop_orders o JOIN t ON t.id = o.id
"""

BACKFILL_DEFAULTS_SQL = """
WITH catalog AS (SELECT DISTINCT ON (store, id) * FROM products)
SELECT 'products' AS table_name, store || ':' || id AS row_key, 'store_type' AS column_name, 'adult' AS value
FROM catalog WHERE store = 'main' AND store_type IS NULL
UNION ALL
SELECT 'shop_orders', CAST(id AS VARCHAR), 'order_number',
       'ORDER-' || CASE WHEN length(CAST(id AS VARCHAR)) >= 8 THEN CAST(id AS VARCHAR) ELSE lpad(CAST(id AS VARCHAR), 8, '0') END
FROM shop_orders WHERE order_number IS NULL
UNION ALL
SELECT 'accounts', CAST(id AS VARCHAR), 'notification_settings',
       '{"email":true,"push":false,"marketing":false,"security":true}'
FROM accounts WHERE notification_settings IS NULL
UNION ALL
SELECT 'products', store || ':' || id, 'stock_status', 'in_stock' FROM catalog WHERE stock_status IS NULL
"""

CHECK_CONSTRAINTS_SQL = """
SELECT 'shop_orders' AS table_name, 'status_enum' AS rule,
       count(*) FILTER (WHERE status NOT IN ('pending', 'processing', 'completed', 'shipped', 'delivered', 'cancelled')) AS bad_rows
FROM shop_orders
UNION ALL SELECT 'shop_orders', 'payment_status_enum',
       count(*) FILTER (WHERE payment_status NOT IN ('pending', 'completed', 'failed', 'refunded', 'paid', 'authorized'))
FROM shop_orders
UNION ALL SELECT 'shop_orders', 'order_number_not_null', count(*) FILTER (WHERE order_number IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'order_number_unique', coalesce(sum(n), 0) FROM (
  SELECT count(*) AS n FROM shop_orders WHERE order_number IS NOT NULL GROUP BY order_number HAVING count(*) > 1)
UNION ALL SELECT 'reviews', 'rating_range', count(*) FILTER (WHERE rating NOT BETWEEN 1 AND 5) FROM reviews
UNION ALL SELECT 'discount_codes', 'type_enum', count(*) FILTER (WHERE type NOT IN ('percentage', 'fixed'))
FROM discount_codes
UNION ALL SELECT 'discount_codes', 'code_unique', coalesce(sum(n), 0) FROM (
  SELECT count(*) AS n FROM discount_codes WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1)
UNION ALL SELECT 'order_lines', 'quantity_positive', count(*) FILTER (WHERE quantity <= 0) FROM order_lines
UNION ALL SELECT 'order_lines', 'order_id_fk', count(*) FROM order_lines l
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = l.order_id)
UNION ALL SELECT 'products', 'category_id_fk', count(*) FROM products p
  WHERE p.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories c WHERE c.id = p.category_id)
UNION ALL SELECT 'products', 'price_positive', count(*) FILTER (WHERE price <= 0) FROM products
"""

SEARCH_ORDERS_SQL = """
WITH o AS (SELECT o.*, a.username, a.email AS account_email FROM shop_orders o LEFT JOIN accounts a ON a.id = o.user_id),
     hits AS (SELECT * FROM o WHERE
        coalesce(contains(lower(order_number), 'ord-17'), false) OR coalesce(contains(lower(account_email), 'ord-17'), false)
        OR coalesce(contains(lower(shipping_info.email), 'ord-17'), false) OR contains(lower(status), 'ord-17')
        OR contains(lower(payment_status), 'ord-17') OR coalesce(contains(lower(shipping_method), 'ord-17'), false)
        OR coalesce(contains(lower(discount_code), 'ord-17'), false) OR starts_with(CAST(id AS VARCHAR), 'ord-17')),
     t AS (SELECT order_id, count(*) AS item_count, sum(quantity * price) AS line_total
           FROM (SELECT DISTINCT ON (id) * FROM order_lines) GROUP BY order_id)
SELECT row_number() OVER (ORDER BY h.created_at DESC NULLS LAST, h.id) AS position, h.id AS order_id, h.order_number,
       h.username, coalesce(t.item_count, 0) AS item_count, CAST(coalesce(t.line_total, 0) AS DECIMAL(20,2)) AS line_total
FROM hits h LEFT JOIN t ON t.order_id = h.id
"""

ORDERS_CARTS_CTE = f"""
WITH catalog AS (SELECT DISTINCT ON (store, id) *, id AS product_id FROM products),
     r AS (SELECT order_id, quantity, {_LINE_STORE_SQL} AS store, {_LINE_PID_SQL} AS product_id
           FROM (SELECT DISTINCT ON (id) * FROM order_lines)),
     p AS (SELECT r.order_id, count(*) AS n, bool_or(c.product_id IS NULL OR NOT coalesce(c.active, false)) AS bad,
                  sum(r.quantity * c.price) AS sub
           FROM r LEFT JOIN catalog c ON c.store = r.store AND c.product_id = r.product_id GROUP BY r.order_id),
     s AS (SELECT o.id AS order_id, o.shipping_method, o.discount_code, o.created_at,
                  CASE WHEN p.n IS NULL THEN 'empty' WHEN p.bad THEN 'unknown_product' ELSE 'priced' END AS status,
                  CASE WHEN p.n IS NOT NULL AND NOT p.bad THEN CAST(p.sub * 100 AS BIGINT) END AS subtotal_cents
           FROM shop_orders o LEFT JOIN p ON p.order_id = o.id),
     m AS (SELECT s.order_id, s.discount_code, s.subtotal_cents,
                  (SELECT c.id FROM discount_codes c WHERE c.code = s.discount_code AND c.active
                     AND c.expires_at > s.created_at ORDER BY c.id LIMIT 1) AS code_id
           FROM s WHERE s.discount_code IS NOT NULL),
     d AS (SELECT m.order_id, m.discount_code AS code, m.code_id,
                  CASE WHEN m.code_id IS NOT NULL AND m.subtotal_cents IS NOT NULL THEN
                    CAST(CASE c.type WHEN 'percentage' THEN round(CAST(m.subtotal_cents AS DECIMAL(20,0)) * c.value / 100, 0)
                                     WHEN 'fixed' THEN least(c.value * 100, m.subtotal_cents) END AS BIGINT) ELSE 0 END AS discount_cents,
                  m.code_id IS NOT NULL AND m.subtotal_cents IS NOT NULL AS applied
           FROM m LEFT JOIN discount_codes c ON c.id = m.code_id)
"""

APPLY_DISCOUNTS_SQL = ORDERS_CARTS_CTE + "SELECT order_id, code, code_id, discount_cents, applied FROM d"

PRICE_CARTS_SQL = ORDERS_CARTS_CTE + """
, sh AS (SELECT s.*, CASE WHEN shipping_method = 'pickup' THEN 0
                          WHEN shipping_method = 'express' THEN CASE WHEN subtotal_cents > 10000 THEN 0 ELSE 1500 END
                          ELSE CASE WHEN subtotal_cents > 5000 THEN 0 ELSE 800 END END AS ship,
                 coalesce(d.discount_cents, 0) AS disc
         FROM s LEFT JOIN d USING (order_id))
SELECT order_id, status, subtotal_cents,
       CASE WHEN status = 'priced' THEN CAST(ship AS BIGINT) END AS shipping_cents,
       CASE WHEN status = 'priced' THEN CAST(disc AS BIGINT) END AS discount_cents,
       CASE WHEN status = 'priced' THEN subtotal_cents + ship - disc END AS total_cents
FROM sh
"""

ORDERS_WITH_ITEMS_SQL = f"""
WITH l AS (SELECT DISTINCT ON (id) * FROM order_lines),
     i AS (SELECT order_id, list({{'id': id, 'store': {_LINE_STORE_SQL}, 'product_id': {_LINE_PID_SQL},
                                  'product_name': product_name, 'quantity': quantity, 'price': price,
                                  'return_status': return_status, 'return_quantity': return_quantity,
                                  'is_refunded': is_refunded}} ORDER BY id) AS items
           FROM l GROUP BY order_id)
SELECT o.id AS order_id, o.order_number, CAST(coalesce(len(i.items), 0) AS INTEGER) AS item_count,
       coalesce(i.items, []) AS items
FROM shop_orders o LEFT JOIN i ON i.order_id = o.id
"""

ORDER_REPAIR_SQL = """
WITH a AS (SELECT email, min(id) AS uid FROM accounts GROUP BY email),
     o AS (SELECT id, user_id, shipping_info, customer_info.address AS ca, payment_data.customerAddress AS pa,
                  """ + _BEST_EMAIL_SQL + """ AS email,
                  shipping_info IS NULL OR NOT coalesce(shipping_info.hasAddress, false)
                    OR NOT coalesce(shipping_info.isValid, false) AS needs
           FROM shop_orders)
SELECT o.id AS order_id, CASE WHEN o.user_id IS NULL THEN a.uid ELSE o.user_id END AS user_id,
       CASE WHEN NOT o.needs THEN 'original'
            WHEN """ + _COMPLETE.format(a="o.ca") + """ THEN 'customer_info'
            WHEN """ + _COMPLETE.format(a="o.pa") + """ THEN 'payment_data' ELSE 'default' END AS address_source
FROM o LEFT JOIN a ON a.email = o.email AND o.user_id IS NULL
"""
