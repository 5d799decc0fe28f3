"""Order status and tracking kept current from a stream of status updates.

Updates may arrive late, twice or in any order. Spark's keyed state holds the updates of
each order, so that a late one is put in its place and what follows is worked out again
for that order alone. A change is announced once: the state remembers for which updates
a notification went out.

Each micro-batch writes the orders it touched, with their new notifications, in one
folder, at most once. A batch that is repeated after a restart therefore neither adds
nor loses a notification.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from etalage.operators.orders import ORDER_STATUSES
from etalage.packaging import share_package
from etalage.sources.batches import read_batches, write_batch_once

REQUEST_SCHEMA = (
    "request_id bigint, kind string, created_at timestamp, actor_id bigint, actor_is_admin boolean, order_id bigint, "
    "line_id bigint, product_id bigint, store string, size string, color string, quantity int, action string, "
    "tracking_number string, carrier string, reason string, refund_id string")
VERSION_SCHEMA = (
    "order_id bigint, status string, tracking_number string, carrier string, changes bigint, notices array<struct<"
    "request_id: bigint, created_at: bigint, old_status: string, new_status: string, tracking_number: string, carrier: string>>")
_UPDATE = ["created_at", "request_id", "action", "tracking_number", "carrier"]


def request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Shop requests read as a stream with a fixed schema."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _place(update: tuple) -> tuple:
    return tuple((v is not None, v or "") if isinstance(v, str) or v is None else (True, v) for v in update)


def follow_order(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add new updates to those of an order and walk through all of them in time order."""
    known = {tuple(u): sent for u, sent in json.loads(state.get[0])} if state.exists else {}
    for part in batches:
        rows = part.astype(object).where(part.notna(), None)
        stored = rows.iloc[0]
        for update in rows[_UPDATE].itertuples(index=False, name=None):
            known.setdefault((int(update[0]), int(update[1]), *update[2:]), False)
    status, tracking, changes, notices = stored.status, (stored.stored_tracking, stored.stored_carrier), 0, []
    for update in sorted(known, key=_place):
        at, request_id, action, number, carrier = update
        shipped = action == "shipped" and bool(number)
        if shipped:
            tracking = number, carrier
        if action != status:
            changes += 1
            if not known[update]:
                notices.append((request_id, at, status, action, *((number, carrier) if shipped else (None, None))))
                known[update] = True
            status = action
    state.update((json.dumps(list(known.items())),))
    names = ("request_id", "created_at", "old_status", "new_status", "tracking_number", "carrier")
    yield pd.DataFrame({"order_id": [key[0]], "status": [status], "tracking_number": [tracking[0]], "carrier": [tracking[1]],
                        "changes": [changes], "notices": [[dict(zip(names, n)) for n in notices]]})


class OrderStatusStream:
    """Follows status updates for the orders of a table. Keep out_dir across restarts."""

    def __init__(self, spark: SparkSession, out_dir: str, orders: DataFrame):
        self.spark, self.out, self.orders = spark, out_dir.rstrip("/"), orders

    def _on_batch(self, touched: DataFrame, batch_id: int) -> None:
        write_batch_once(touched, f"{self.out}/versions", batch_id)

    def start(self, requests: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Updates with a status that does not exist, or for an unknown order, change nothing and are not kept."""
        share_package(self.spark)
        stored = self.orders.select(F.col("id").alias("order_id"), "status", F.col("tracking_number").alias("stored_tracking"),
                                    F.col("carrier").alias("stored_carrier"))
        updates = (requests.filter((F.col("kind") == "status_update") & F.col("action").isin(*ORDER_STATUSES))
                   .select("order_id", *_UPDATE).withColumn("created_at", F.unix_micros("created_at")).join(stored, "order_id"))
        followed = updates.groupBy("order_id").applyInPandasWithState(
            follow_order, VERSION_SCHEMA, "updates string", "update", GroupStateTimeout.NoTimeout)
        writer = (followed.writeStream.outputMode("update").foreachBatch(self._on_batch)
                  .option("checkpointLocation", f"{self.out}/checkpoint"))
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()

    def current(self) -> DataFrame:
        """One row per order: its status, tracking and number of changes by now."""
        versions = read_batches(self.spark, f"{self.out}/versions", VERSION_SCHEMA)
        latest = versions.groupBy("order_id").agg(
            F.max_by(F.struct("status", "tracking_number", "carrier", "changes"), "batch_id").alias("_new"))
        joined = self.orders.withColumnRenamed("id", "order_id").join(latest, "order_id", "left")
        return joined.select("order_id", *[F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}")).alias(c)
                                           for c in ("status", "tracking_number", "carrier")],
                             F.coalesce("_new.changes", F.lit(0)).cast("bigint").alias("changes"))

    def outbox(self) -> DataFrame:
        """One row per notification to send."""
        notice = read_batches(self.spark, f"{self.out}/versions", VERSION_SCHEMA).select("order_id", F.explode("notices").alias("n"))
        return notice.select("order_id", "n.*").withColumn("created_at", F.timestamp_micros("created_at"))
