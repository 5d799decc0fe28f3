"""Requests that act on each other, against a shop that handles them one by one."""

import datetime as dt
import os
import random

import pytest

from etalage.operators import requests as req
from etalage.sources.tables import ShopTables
from tests import sequential
from tests.conftest import data_root

ORDER_COLUMNS = ("id", "status", "payment_status", "refund_id", "tracking_number", "carrier")
LINE_COLUMNS = ("id", "return_status", "is_refunded")


def picked(rows, columns):
    return sorted((tuple(r[c] for c in columns) for r in rows), key=repr)


def assert_same_as_one_by_one(requests, orders, lines):
    results = req.process_requests(requests, orders, lines).cache()
    as_dicts = [[r.asDict() for r in df.collect()] for df in (requests, orders, lines)]
    outcomes, left, kept, sent = sequential.process_requests(*as_dicts)
    got = results.filter("record = 'request'").collect()
    assert picked(got, ("id", "kind", "order_id", "outcome", "lines")) == sorted(outcomes, key=repr)
    assert picked(req.updated_orders(orders, results).collect(), ORDER_COLUMNS) == picked(left.values(), ORDER_COLUMNS)
    assert picked(req.updated_lines(lines, results).collect(), LINE_COLUMNS) == picked(kept.values(), LINE_COLUMNS)
    assert picked(req.notifications(results).collect(), ("request_id", "order_id", "old_status", "new_status")) == sorted(sent, key=repr)
    return {r.outcome for r in got}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_given_requests(spark, which):
    t = ShopTables(spark, os.path.join(data_root(), which))
    assert_same_as_one_by_one(t.shop_requests, t.shop_orders, t.order_lines)
