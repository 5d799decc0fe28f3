"""Small scenarios built row by row, with the shop tables' own schemas."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest

from etalage.operators import catalog as cat
from etalage.operators import maintenance as mnt
from etalage.operators import orders as ords

T0 = dt.datetime(2025, 3, 1, 10, 0, tzinfo=dt.timezone.utc)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def make(spark, sf_small):
    schemas = {}

    def build(name, rows):
        if name not in schemas:
            schemas[name] = spark.read.parquet(os.path.join(sf_small, f"{name}.parquet")).schema
        schema = schemas[name]
        full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        return spark.createDataFrame(full, schema)
    return build


def product(store, pid, **kw):
    row = {"id": pid, "store": store, "name": f"Produit {pid}", "price": Decimal("99.99"), "active": True}
    row.update(kw)
    return row


def line(lid, oid, pid, qty, size, color, store_col="product_id", **kw):
    row = {"id": lid, "order_id": oid, store_col: pid, "product_name": "x", "quantity": qty,
           "price": Decimal("99.99"), "variant_info": json.dumps({"size": size, "color": color})}
    row.update(kw)
    return row


def order(oid, minutes, **kw):
    row = {"id": oid, "order_number": f"ORD-{oid}", "user_id": 1, "total_amount": Decimal("10.00"),
           "status": "pending", "payment_status": "pending", "created_at": at(minutes)}
    row.update(kw)
    return row


def test_corner_delete_soft_then_hard(make):
    """A corner product with an order line is soft-deleted; one without is deleted."""
    catalog = cat.unify_catalog(make("products", [product("corner", 1, _actiontype="delete"),
                                                  product("corner", 2, _actiontype="hardDelete"),
                                                  product("main", 3, store_type="deleted")]))
    lines = make("order_lines", [line(1, 1, 1, 1, "M", "Noir", store_col="corner_product_id"),
                                 line(2, 1, 3, 1, "M", "Noir")])
    got = {(r["store"], r["product_id"]): r["decision"] for r in mnt.deletion_plan(catalog, lines).collect()}
    assert got == {("corner", 1): "soft_delete", ("corner", 2): "delete", ("main", 3): "blocked"}


def test_fixed_code_on_a_40_euro_cart(make):
    """Codes of 10%, 15% and a fixed 8 euros; a 40 euro standard cart with the fixed code totals 40.00."""
    catalog = cat.unify_catalog(make("products", [product("main", 1, price=Decimal("40.00"))]))
    codes = make("discount_codes", [
        {"id": 1, "code": "DIX", "type": "percentage", "value": Decimal("10"), "active": True, "expires_at": at(999)},
        {"id": 2, "code": "QUINZE", "type": "percentage", "value": Decimal("15"), "active": True, "expires_at": at(999)},
        {"id": 3, "code": "FIXE8", "type": "fixed", "value": Decimal("8"), "active": True, "expires_at": at(999)},
        {"id": 4, "code": "NOEXP", "type": "fixed", "value": Decimal("8"), "active": True, "expires_at": None}])
    orders = make("shop_orders", [order(1, 0, shipping_method="standard", discount_code="FIXE8"),
                                  order(2, 0, shipping_method="express", discount_code="QUINZE"),
                                  order(3, 0, shipping_method="pickup", discount_code="NOEXP"),
                                  order(4, 0, shipping_method=None)])
    lines = make("order_lines", [line(1, 1, 1, 1, "M", "Noir"), line(2, 2, 1, 3, "M", "Noir"),
                                 line(3, 3, 1, 1, "M", "Noir")])
    got = {r["order_id"]: (r["status"], r["subtotal_cents"], r["shipping_cents"], r["discount_cents"],
                           r["total_cents"]) for r in ords.price_carts(orders, lines, catalog, codes).collect()}
    assert got == {1: ("priced", 4000, 800, 800, 4000), 2: ("priced", 12000, 0, 1800, 10200),
                   3: ("priced", 4000, 0, 0, 4000), 4: ("empty", None, None, None, None)}


def test_same_id_in_every_store_under_both_priorities(spark, make):
    catalog = cat.unify_catalog(make("products", [product(s, 5) for s in cat.STORES]))
    refs = spark.createDataFrame([(None, 5), ("kids", 5), ("nowhere", 5), (None, 6)],
                                 "hint string, product_id long")
    stock_order = {(r["hint"], r["product_id"]): r["store"] for r in cat.resolve_products(refs, catalog).collect()}
    assert stock_order == {(None, 5): "corner", ("kids", 5): "kids", ("nowhere", 5): "corner", (None, 6): None}
    lookup = ("main", "sneakers", "kids", "corner")
    shop_order = {(r["hint"], r["product_id"]): r["store"]
                  for r in cat.resolve_products(refs, catalog, priority=lookup).collect()}
    assert shop_order[(None, 5)] == "main"


def test_orphan_email_is_not_retried(make):
    """The shipping email matches nobody but the payment email would: the order stays an orphan."""
    # Made-up accounts and e-mail addresses for the test.
    accounts = make("accounts", [{"id": 1, "username": "a", "email": "known@example.test"}])
    orders = make("shop_orders", [order(1, 0, user_id=None,
                                        shipping_info={"email": "nobody@example.test"},
                                        payment_data={"customerEmail": "known@example.test"}),
                                  order(2, 0, user_id=None, shipping_info={"email": ""},
                                        payment_data={"customerEmail": "known@example.test"})])
    got = {r["order_id"]: r["user_id"] for r in ords.link_orphan_orders(orders, accounts).collect()}
    assert got == {1: None, 2: 1}
