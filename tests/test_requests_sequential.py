"""Request-driven jobs agree with a plain sequential walk over the whole tables."""

import os

import pytest

from etalage.plans import jobs
from tests import sequential
from tests.conftest import data_root

CASES = {
    "cancel_orders": (sequential.cancel, ("request_id", "order_id", "outcome", "restored_units")),
    "request_returns": (sequential.request_returns, ("request_id", "order_id", "outcome", "reason", "line_count")),
    "decide_returns": (sequential.decide_returns, ("request_id", "order_id", "outcome", "lines", "restocked_units")),
    "order_status_changes": (sequential.status_changes, ("request_id", "order_id", "old_status", "new_status",
                                                         "outcome", "notify", "tracking")),
    "audit_variants": (sequential.audit, ("store", "product_id", "problem", "repaired")),
    "payment_state": (sequential.payment_state, ("order_number", "status", "payment_status", "last_event_id",
                                                 "created")),
    "mark_refunds": (sequential.mark_refunds, ("request_id", "order_id", "found", "lines_flagged")),
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sequential(spark, which, name):
    tables_dir = os.path.join(data_root(), which)
    oracle, cols = CASES[name]
    got = sorted((tuple(r[c] for c in cols) for r in getattr(jobs, name)(spark, tables_dir).collect()), key=repr)
    assert got == oracle(tables_dir)
