"""Placement of rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose
size is a prime number. The shards take turns, each claiming its next free
slot, until the table is full. A row's key is hashed to a slot, which names its
shard. All shards get almost equally many slots, and when one is added or
removed, most slots keep their shard, so few rows have to move.

Defined results for odd input: NULL keys share one slot; equal keys always
share a shard; an empty table gives an empty result; a column that the
operator adds must not exist yet (other columns are kept unchanged).
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SLOTS = 16_381        # a prime number, over 100 slots for each of 128 shards


def fill_table(shards: list[str], slots: int = TABLE_SLOTS) -> list[str]:
    """The shard of every slot. Its size is fixed, whatever the data's size."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards need different names, at least one and at most one for each slot")
    order = sorted(shards)
    # A permutation of the slots: start at an offset, go on by a fixed skip.
    at = [zlib.crc32(f"offset:{name}".encode()) % slots for name in order]
    skip = [zlib.crc32(f"skip:{name}".encode()) % (slots - 1) + 1 for name in order]
    table: list[str | None] = [None] * slots
    free = slots
    while free:
        for turn, name in enumerate(order[:free]):
            while table[at[turn]] is not None:
                at[turn] = (at[turn] + skip[turn]) % slots
            table[at[turn]] = name
        free -= min(free, len(order))
    return table


def assign_shards(spark: SparkSession, df: DataFrame, key: str, shards: list[str],
                  slots: int = TABLE_SLOTS) -> DataFrame:
    """``df`` with the columns ``slot`` and ``shard`` of each row's ``key``."""
    if {"slot", "shard"} & {name.lower() for name in df.columns}:
        raise ValueError("the input has a column named slot or shard")
    table = spark.createDataFrame(list(enumerate(fill_table(shards, slots))), "slot int, shard string")
    placed = df.withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    # The table has ``slots`` rows at any size of the data, so it may be broadcast.
    return placed.join(F.broadcast(table), "slot").select(*df.columns, "slot", "shard")
