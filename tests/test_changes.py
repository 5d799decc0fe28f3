"""Change lists, editorial content and stock holds agree with walking their rows one at a time."""

import os

import pytest

from etalage.operators import maintenance
from etalage.plans import jobs
from etalage.sources.tables import ShopTables
from tests.conftest import data_root


def test_changes_act_in_order(spark):
    # Made-up products and changes.
    table = spark.createDataFrame([(1, 7, 10, True, "a"), (2, 7, 20, None, "b"), (3, 8, 30, False, "c")],
                                  "id bigint, user_id bigint, price int, active boolean, name string")
    steps = [(1, "toggle", "active", None, 7, False, "applied"), (1, "patch", "active", "true", 7, False, "applied"),
             (1, "toggle", "active", None, 7, False, "applied"), (1, "patch", "price", "12", 7, None, "applied"),
             (1, "patch", "price", "abc", 7, False, "bad_value"), (1, "patch", "name", None, 7, False, "kept"),
             (1, "patch", "colour", "x", 7, False, "unknown_column"), (1, "toggle", "price", None, 7, False, "bad_value"),
             (2, "patch", "name", "z", 8, False, "forbidden"), (2, "delete", None, None, 8, False, "forbidden"),
             (2, "patch", "name", "y", 8, True, "applied"), (3, "delete", None, None, 8, False, "applied"),
             (3, "patch", "name", "late", 8, False, "unknown_row"), (4, "delete", None, None, 8, True, "unknown_row"),
             (2, "move", "name", "y", 7, False, "unknown_action")]
    changes = spark.createDataFrame(
        [(i, *step[:6]) for i, step in enumerate(steps)],
        "seq int, id bigint, op string, column string, value string, actor_id bigint, actor_is_admin boolean")
    after, outcomes = maintenance.apply_changes(table, changes, ["id"], owner_col="user_id")
    assert [r.outcome for r in outcomes.orderBy("seq").collect()] == [s[6] for s in steps]
    assert sorted(map(tuple, after.collect())) == [(1, 7, 12, False, "a"), (2, 7, 20, None, "y")]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_collections_get_the_lowest_brand_of_a_shared_pattern(spark, which):
    tables_dir = os.path.join(data_root(), which)
    t = ShopTables(spark, tables_dir)
    editorial, brands = t.editorial.collect(), [(r.id, r.name.lower()) for r in t.brands.collect()]
    patterns = [r.name.lower() for r in editorial if r.kind == "brand_pattern"]
    expected = {}
    for r in editorial:
        if r.kind == "collection":
            shared = [p for p in patterns if p in r.name.lower()]
            ids = [i for i, name in brands if any(p in name for p in shared)]
            expected[r.id] = r.brand_id if r.brand_id is not None else min(ids, default=None)
    found = jobs.match_collection_brands(spark, tables_dir).collect()
    assert {r.id: r.brand_id for r in found} == expected and len(found) == len(expected)


def test_archive_images_and_live_holds(spark, sf_mid):
    t = ShopTables(spark, sf_mid)
    images = {(r.archive_id, r.image_path, r.display_order) for r in jobs.extract_archive_images(spark, sf_mid).collect()}
    assert images == {(r.id, r.image_path, 1) for r in t.editorial.filter("kind = 'archive'").collect()
                      if r.image_path and r.image_path.strip()}
    held = {}
    for r in t.stock_reservations.filter("status = 'active' AND expires_at > '2026-01-01' AND created_at <= '2026-01-01'").collect():
        held[r.variant_id] = held.get(r.variant_id, 0) + r.quantity
    assert held and {r.variant_id: r.held for r in jobs.reservation_status(spark, sf_mid).collect()} == held
