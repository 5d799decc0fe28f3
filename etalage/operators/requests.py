"""All requests about orders worked through in one time order.

A cancellation, shipment, return, decision or refund depends on what earlier requests
did to the same order, and on nothing else. So the rows of an order (itself, its lines,
its requests in time order) are sorted next to each other, and one pass folds each
order's requests over its state. Only that state is held in memory, however many
requests an order has, and only orders with requests take part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etalage.operators.orders import ORDER_STATUSES
from etalage.packaging import share_package

ORDER_REQUESTS = ("cancel", "return_request", "return_decision", "refund", "status_update")
# Requests at one time are taken in the order of these columns.
TIE_BREAKERS = ("request_id", "kind", "order_id", "action", "actor_id", "actor_is_admin", "tracking_number", "carrier", "refund_id")
_ORDER_FIELDS = ("status", "payment_status", "refund_id", "tracking_number", "carrier")
_LINE_FIELDS = ("return_status", "return_quantity", "return_reason", "is_refunded")
# One table holds all results, told apart by record: 'request', 'order', 'line' or 'returned'.
RESULT_SCHEMA = (
    "record string, id bigint, order_id bigint, kind string, created_at timestamp, outcome string, lines bigint, old_status string, "
    "status string, payment_status string, refund_id string, tracking_number string, carrier string, removed boolean, "
    "return_status string, return_quantity int, return_reason string, is_refunded boolean")


@dataclass
class OrderState:
    """An order and its lines as the requests so far left them; an unknown order has no fields."""
    fields: dict | None = None
    lines: dict[int, dict] = field(default_factory=dict)
    changed: bool = False
    removed: bool = False
    returned: list[dict] = field(default_factory=list)      # lines whose return was approved by the last request

    def cancel(self, request) -> tuple[str, int]:
        if self.fields is None:
            return "not_found", 0
        if request.actor_is_admin is not True and (request.actor_id is None or request.actor_id != self.fields["user_id"]):
            return "forbidden", 0
        if self.fields["status"] != "pending":
            return "not_pending", 0
        count = len(self.lines)
        self.fields, self.lines, self.removed = None, {}, True
        return "cancelled", count

    def return_request(self, request) -> tuple[str, int]:
        order = self.fields

        def returnable(asked) -> bool:
            line = self.lines.get(asked["line_id"])
            return (line is not None and asked["actor_id"] is not None and asked["actor_id"] == order["user_id"]
                    and line["return_status"] in (None, "none")
                    and asked["quantity"] is not None and 1 <= asked["quantity"] <= line["quantity"])

        if order is None or order["status"] != "delivered" or not all(map(returnable, request.asked)):
            return "refused", 0
        # A line named twice keeps the larger quantity.
        for asked in sorted(request.asked, key=lambda a: (a["quantity"], a["reason"] or "")):
            self.lines[asked["line_id"]].update(return_status="requested", return_quantity=asked["quantity"],
                                                return_reason=asked["reason"], changed=True)
        return "accepted", len({a["line_id"] for a in request.asked})

    def _with_status(self, status: str) -> list[dict]:
        return [line for line in self.lines.values() if line["return_status"] == status]

    def return_decision(self, request) -> tuple[str, int]:
        requested = self._with_status("requested")
        if request.actor_is_admin is not True:
            return "forbidden", 0
        if not requested:
            return "nothing_requested", 0
        if request.action not in ("approved", "rejected"):
            return "refused", 0
        for line in requested:
            line.update(return_status=request.action, changed=True)
        self.returned = requested if request.action == "approved" else []
        return request.action, len(requested)

    def refund(self, request) -> tuple[str, int]:
        if self.fields is None:
            return "not_found", 0
        self.fields.update(payment_status="refunded", refund_id=request.refund_id)
        self.changed = True
        approved = self._with_status("approved")
        for line in approved:
            line.update(is_refunded=True, changed=True)
        return "refunded", len(approved)

    def status_update(self, request) -> tuple[str, int]:
        if self.fields is None:
            return "unknown_order", 0
        if request.action not in ORDER_STATUSES:
            return "refused", 0
        outcome = "unchanged" if request.action == self.fields["status"] else "changed"
        self.fields["status"], self.changed = request.action, True
        if request.action == "shipped" and request.tracking_number:
            self.fields.update(tracking_number=request.tracking_number, carrier=request.carrier)
        return outcome, 0

    def results(self, order_id: int) -> Iterator[dict]:
        """What has changed, once all requests are done."""
        if self.changed or self.removed:
            yield {"record": "order", "id": order_id, "removed": self.removed} | {f: (self.fields or {}).get(f) for f in _ORDER_FIELDS}
        for line_id, line in self.lines.items():
            if line.get("changed"):
                yield {"record": "line", "id": line_id, "order_id": order_id} | {f: line[f] for f in _LINE_FIELDS}


def fold_requests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold sorted rows (an order, its lines, its requests) into results; states pass from batch to batch."""
    columns = [c.split()[0] for c in RESULT_SCHEMA.split(", ")]
    order_id, state = None, OrderState()
    for part in batches:
        out = []
        for row in part.astype(object).where(part.notna(), None).itertuples():
            if row.order_id is None or row.order_id != order_id:
                out += state.results(order_id)
                order_id, state = row.order_id, OrderState()
            if row.order is not None:
                state.fields = dict(row.order)
            elif row.line is not None:
                state.lines[row.line["id"]] = dict(row.line)
            else:
                before = (state.fields or {}).get("status")
                outcome, lines = getattr(state, row.kind)(row)
                found = {"record": "request", "id": row.request_id, "order_id": row.order_id, "kind": row.kind,
                         "created_at": row.created_at, "outcome": outcome, "lines": lines}
                if outcome == "changed":
                    shipped = row.action == "shipped" and bool(row.tracking_number)
                    found |= {"old_status": before, "status": row.action, "tracking_number": row.tracking_number if shipped else None,
                              "carrier": row.carrier if shipped else None}
                out.append(found)
                out += [{"record": "returned", "id": line["id"], "order_id": row.order_id, "created_at": row.created_at,
                         "return_quantity": line["return_quantity"]} for line in state.returned]
                state.returned = []
        yield pd.DataFrame(out, columns=columns).astype(object)
    yield pd.DataFrame(list(state.results(order_id)), columns=columns).astype(object)


def requests_in_order(requests: DataFrame) -> DataFrame:
    """One row per request about an order. Exact copies count once; the lines of one return request are gathered in `asked`."""
    rows = requests.filter(F.col("kind").isin(*ORDER_REQUESTS)).distinct()
    is_return = F.col("kind") == "return_request"
    asked = F.struct("line_id", "quantity", "reason", "actor_id")
    returns = rows.filter(is_return).groupBy("request_id", "kind", "order_id").agg(
        F.min("created_at").alias("created_at"), F.min("action").alias("action"), F.collect_list(asked).alias("asked"))
    return (rows.filter(~is_return).select("created_at", *TIE_BREAKERS)
            .unionByName(returns, allowMissingColumns=True))


def process_requests(requests: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Results (RESULT_SCHEMA) of all requests about orders, each judged on what earlier ones left.

    record is 'request' for the outcome of each request, 'order' for orders that changed
    or were removed, 'line' for lines that changed and 'returned' for each line that came
    back, at the time of its approval. See updated_orders, updated_lines
    and notifications for the tables that follow from them.
    """
    share_package(requests.sparkSession)
    asked = requests_in_order(requests)
    touched = asked.select("order_id").distinct()
    own = orders.select(F.col("id").alias("order_id"), F.struct("user_id", *_ORDER_FIELDS).alias("order"))
    bought = lines.dropDuplicates(["id"]).select("order_id", F.struct("id", "quantity", *_LINE_FIELDS).alias("line"))
    rows = (asked.unionByName(own.join(touched, "order_id", "left_semi"), allowMissingColumns=True)
            .unionByName(bought.join(touched, "order_id", "left_semi"), allowMissingColumns=True))
    # Requests without an order id have no common state, so they are spread by their own id.
    spread = rows.repartition(F.coalesce("order_id", F.xxhash64("request_id")))
    return (spread.sortWithinPartitions("order_id", F.col("order").isNull(), F.col("line").isNull(), "created_at", *TIE_BREAKERS)
            .mapInPandas(fold_requests, RESULT_SCHEMA))


def updated_orders(orders: DataFrame, results: DataFrame) -> DataFrame:
    """The orders table after all requests, without cancelled orders."""
    changes = results.filter(F.col("record") == "order").select("id", F.struct("removed", *_ORDER_FIELDS).alias("_new"))
    joined = orders.join(changes, "id", "left").filter(~F.coalesce("_new.removed", F.lit(False)))
    return joined.select(*[F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}")).alias(c) if c in _ORDER_FIELDS
                           else F.col(c) for c in orders.columns])


def updated_lines(lines: DataFrame, results: DataFrame) -> DataFrame:
    """The order lines after all requests, one row per line, without those of cancelled orders."""
    changes = results.filter(F.col("record") == "line").select("id", F.struct(*_LINE_FIELDS).alias("_new"))
    gone = results.filter((F.col("record") == "order") & F.col("removed")).select(F.col("id").alias("order_id"))
    joined = lines.dropDuplicates(["id"]).join(gone, "order_id", "left_anti").join(changes, "id", "left")
    return joined.select(*[F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}")).alias(c) if c in _LINE_FIELDS
                           else F.col(c) for c in lines.columns])


def notifications(results: DataFrame) -> DataFrame:
    """One row to send per change of an order's status."""
    return results.filter((F.col("record") == "request") & (F.col("outcome") == "changed")).select(
        F.col("id").alias("request_id"), "order_id", "old_status", F.col("status").alias("new_status"), "tracking_number", "carrier", "created_at")
