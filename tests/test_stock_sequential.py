"""Stock jobs agree with a plain sequential walk over the whole tables."""

import os

import pytest

from etalage.plans import jobs
from tests import sequential
from tests.conftest import data_root


def _dirs():
    root = data_root()
    return [os.path.join(root, "sf0.01"), os.path.join(root, "odd")]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_allocate_orders_equals_sequential(spark, which):
    tables_dir = os.path.join(data_root(), which)
    expected, _ = sequential.allocate(tables_dir)
    got = {r["order_id"]: (r["outcome"], r["amount"]) for r in jobs.allocate_orders(spark, tables_dir).collect()}
    assert got.keys() == expected.keys()
    diffs = [(k, got[k], expected[k]) for k in expected if got[k] != expected[k]]
    assert not diffs, diffs[:5]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_stock_movements_equal_sequential(spark, which):
    tables_dir = os.path.join(data_root(), which)
    expected, _ = sequential.stock_movements(tables_dir)
    got = sorted(((r["request_id"], r["outcome"], r["level_before"], r["level_after"])
                  for r in jobs.apply_stock_movements(spark, tables_dir).collect()), key=repr)
    assert got == expected


def like(table, values):
    """Rows with the given values; all other columns are null."""
    names = list(values[0])
    types = ", ".join(f"{n} {table.schema[n].dataType.simpleString()}" for n in names)
    made = table.sparkSession.createDataFrame([tuple(v[n] for n in names) for v in values], types)
    return table.limit(0).unionByName(made, allowMissingColumns=True)
