"""Stable placement of rows on shards through a permutation-filled lookup table.

Each shard prefers the slots of a prime-sized table in an order of its own. The
shards take turns claiming their next free slot until the table is full, so all
hold nearly equally many slots, and adding or removing a shard moves few others.
The table has a fixed size, so it is broadcast, and placing a row is one lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the position in `shards` of the shard that claimed it. size must be prime."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("give between one and `size` shards, each once")
    if size < 2 or any(size % k == 0 for k in range(2, int(size ** 0.5) + 1)):
        raise ValueError("the table size must be prime, so that every step visits every slot")
    at = [xxhash.xxh64_intdigest(s, 1) % size for s in shards]
    step = [xxhash.xxh64_intdigest(s, 2) % (size - 1) + 1 for s in shards]
    table, free = [-1] * size, size
    while free:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % size
            table[at[shard]] = shard
            free -= 1
            if not free:
                break
    return table


def place(rows: DataFrame, key: Sequence[str], shards: Sequence[str], size: int = TABLE_SIZE,
          into: str = "shard") -> DataFrame:
    """Add the shard of each row, by the hash of its key columns, as column `into` (replacing one of that name).

    Rows with equal keys share a shard; nulls are a key like any other.
    """
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(lookup_table(shards, size))], "_slot int, _shard string")
    slot = F.pmod(F.xxhash64(*key), F.lit(size)).cast("int")
    kept = [c for c in rows.columns if c != into]
    return (rows.withColumn("_slot", slot).join(F.broadcast(table), "_slot")
            .select(*kept, F.col("_shard").alias(into)))
