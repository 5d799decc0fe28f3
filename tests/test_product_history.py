"""The versions of products agree with walking their changes one at a time."""

import os
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from etalage.operators.catalog import unify_catalog
from etalage.operators.history import KEY, TRACKED, product_history
from etalage.operators.maintenance import apply_changes
from etalage.plans import jobs
from etalage.sources.tables import ShopTables
from tests.conftest import data_root


def walk(spark, catalog, changes):
    """Versions by changing one product value after the other; outcomes and types come from apply_changes."""
    outcomes = apply_changes(catalog, changes.withColumn("seq", F.struct("created_at", "id")), KEY)[1]
    types = dict(catalog.dtypes)
    typed = [F.when(F.col("column") == c, F.col("value")).try_cast(types[c]).alias(f"as_{c}") for c in TRACKED]
    applied = outcomes.filter("outcome = 'applied'").select("*", *typed).orderBy("store", "product_id", "created_at", "id").collect()
    found = {(r.store, r.product_id): [[tuple(r[c] for c in TRACKED), None, None]] for r in catalog.collect()}
    for (*key, at), steps in groupby(applied, lambda r: (r.store, r.product_id, r.created_at)):
        versions = found[tuple(key)]
        now = dict(zip(TRACKED, versions[-1][0]))
        for step in steps:
            if step.op == "delete":
                versions[-1][2], now = at, None
                break
            if step.column in TRACKED:
                old = now[step.column]
                now[step.column] = step[f"as_{step.column}"] if step.op == "patch" else None if old is None else not old
        if now and tuple(now.values()) != versions[-1][0]:
            versions[-1][2] = at
            versions.append([tuple(now.values()), at, None])
    return {(*key, i, *values, start, end) for key, versions in found.items() for i, (values, start, end) in enumerate(versions, 1)}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_history_equals_a_plain_walk(spark, which):
    tables_dir = os.path.join(data_root(), which)
    t = ShopTables(spark, tables_dir)
    changes = (t.record_changes.filter("table_name = 'products'")
               .withColumnRenamed("action", "op").withColumnRenamed("column_name", "column"))
    rows = [tuple(r) for r in jobs.product_history(spark, tables_dir).collect()]
    assert len(set(rows)) == len(rows) and set(rows) == walk(spark, unify_catalog(t.products), changes)


def test_changes_of_one_time_make_one_version(spark):
    # Made-up products and changes: (id, day, product, op, column, value).
    shelf = spark.createDataFrame([("main", p, "a", 5, True, None, False) for p in (1, 2, 3, 4)],
                                  "store string, product_id bigint, name string, price int, active boolean, featured boolean, new boolean")
    steps = [(1, 1, 1, "patch", "name", "b"), (2, 1, 1, "patch", "name", "a"), (3, 2, 1, "toggle", "active", None),
             (4, 2, 1, "patch", "price", "6"), (5, 3, 1, "toggle", "active", None), (6, 4, 1, "toggle", "featured", None),
             (7, 5, 1, "patch", "active", "false"), (8, 6, 1, "toggle", "active", None), (9, 6, 1, "toggle", "active", None),
             (10, 7, 1, "toggle", "active", None), (11, 1, 2, "patch", "name", "z"), (12, 1, 2, "delete", None, None),
             (13, 2, 2, "patch", "name", "y"), (14, 1, 3, "patch", "name", "c"), (15, 4, 3, "delete", None, None)]
    changes = (spark.createDataFrame([(i, d, "main", p, op, c, v, True, 1) for i, d, p, op, c, v in steps],
                                     "id bigint, day int, store string, product_id bigint, op string, column string, value string, "
                                     "actor_is_admin boolean, actor_id bigint")
               .withColumn("created_at", F.timestamp_seconds(F.col("day") * 86400)))
    day = {c: (F.unix_seconds(c) / 86400).cast("int").alias(c) for c in ("valid_from", "valid_to")}
    found = product_history(shelf, changes).select("product_id", "version", "name", "price", "active", *day.values())
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == [
        (1, 1, "a", 5, True, None, 2), (1, 2, "a", 6, False, 2, 3), (1, 3, "a", 6, True, 3, 5), (1, 4, "a", 6, False, 5, 7),
        (1, 5, "a", 6, True, 7, None), (2, 1, "a", 5, True, None, 1), (3, 1, "a", 5, True, None, 1), (3, 2, "c", 5, True, 1, 4),
        (4, 1, "a", 5, True, None, None)]
