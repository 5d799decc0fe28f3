"""Work on each row together with the next one, in an order over the whole table.

Rows are dealt to tasks by ranges of the first column of the order and sorted there.
Only the first and last row of each task are matched up afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from etalage.llm.storage import stored


def fill(part: pd.DataFrame, columns: Sequence[str]) -> pd.DataFrame:
    """The given columns in order; those that part lacks are null."""
    return part.assign(**{c: None for c in columns if c not in part})[list(columns)]


def map_with_next(rows: DataFrame, order: Sequence[str], compute: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
                  schema: str, name: str) -> DataFrame:
    """compute(part, following) for stretches of rows, where row i of `following` comes right after row i of `part`.

    The row after the last one is the first one. An empty table gives an empty result.
    """
    spark = rows.sparkSession
    result = StructType.fromDDL(schema)
    result_names = result.fieldNames()
    border = [StructField(f"_border_{f.name}", f.dataType) for f in rows.schema]
    walked = StructType([*result.fields, StructField("_task", IntegerType()), StructField("_last", BooleanType()),
                         *border])
    own = rows.columns

    def at_border(row: pd.DataFrame, last: bool) -> pd.DataFrame:
        row = row.rename(columns={c: f"_border_{c}" for c in own})
        row = row.assign(_task=TaskContext.get().partitionId(), _last=last)
        return fill(row, walked.fieldNames())

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for part in batches:
            if part.empty:
                continue
            if held is None:
                yield at_border(part.iloc[:1], False)
            else:
                part = pd.concat([held, part], ignore_index=True)
            held = part.iloc[-1:]
            if len(part) > 1:
                found = compute(part.iloc[:-1].reset_index(drop=True), part.iloc[1:].reset_index(drop=True))
                yield fill(found, walked.fieldNames())
        if held is not None:
            yield at_border(held, True)

    def join_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            for i in range(len(part)):
                now, following = (part.iloc[i:i + 1][[f"{p}{c}" for c in own]].set_axis(own, axis=1).reset_index(drop=True)
                                  for p in ("a_", "b_"))
                yield compute(now, following)[result_names]

    # The driver samples what rows are dealt by, so that is the first column alone. Digits of hashes pack well.
    ranged = rows.repartitionByRange(order[0]).sortWithinPartitions(*order)
    done = stored(ranged.mapInPandas(walk, walked), name, "zstd")
    ends = done.where("_last")
    # One row per task: which task holds the rows that come next.
    by_task = Window.orderBy("_task")
    after = ends.select("_task", F.coalesce(F.lead("_task").over(by_task), F.lit(None).cast("int")).alias("_next"))
    first_task = ends.agg(F.min("_task")).first()[0]
    after = after.fillna({"_next": -1 if first_task is None else first_task})
    left = ends.join(after, "_task").select("_next", *[F.col(f"_border_{c}").alias(f"a_{c}") for c in own])
    right = done.where("NOT _last").select(F.col("_task").alias("_next"),
                                           *[F.col(f"_border_{c}").alias(f"b_{c}") for c in own])
    joined = left.join(right, "_next").drop("_next").mapInPandas(join_up, result)
    return done.where("_last IS NULL").select(*result_names).unionByName(joined)
