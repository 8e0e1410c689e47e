"""Shard rows with a consistent-hashing lookup table, using only Spark SQL functions.

Implements Eisenbud et al., "Maglev" (NSDI 2016). Each shard has its own preference list, a
permutation of the slots in a prime-sized table. The table is filled round-robin, giving each shard
its next preferred free slot. Slot counts differ by at most one between shards, and adding or
removing a shard reassigns few of the other slots.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, split, xxhash64

from hingeworks.operators.rows import unique_column_name

# Keeps the broadcast lookup table under about 16 MB, regardless of the data.
MAX_SLOTS = 2**20


class ShardTable:
    """Slot-to-shard lookup table. It depends only on the shard ids and ``seed``, never on data.

    Keep ``slots`` fixed for the lifetime of a dataset. Use at least 100 slots per shard to balance
    shard sizes to within 1%.
    """

    def __init__(self, shards: Iterable[int], slots: int = 65_537, seed: int = 0):
        self.shards = sorted(set(shards))
        if not 1 <= len(self.shards) <= slots <= MAX_SLOTS:
            raise ValueError(
                f"need at least one shard, a slot for each, and at most {MAX_SLOTS}"
            )
        if slots < 2 or any(
            slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)
        ):
            raise ValueError(f"the number of slots must be prime, not {slots}")
        self.slots = slots
        self.seed = seed
        self.owners: list[int | None] = [None] * slots
        round_robin = cycle([(shard, self.preferences(shard)) for shard in self.shards])
        for shard, preferred_slots in islice(round_robin, slots):
            self.owners[
                next(slot for slot in preferred_slots if self.owners[slot] is None)
            ] = shard

    def preferences(self, shard: int) -> Iterator[int]:
        """Return the shard's slot permutation. Any stride covers a prime-sized table."""
        digest = hashlib.sha256(f"{self.seed}:{shard}".encode()).digest()
        offset = int.from_bytes(digest[:8]) % self.slots
        stride = int.from_bytes(digest[8:16]) % (self.slots - 1) + 1
        return ((offset + step * stride) % self.slots for step in range(self.slots))


def assign_shards(
    df: DataFrame, table: ShardTable, key_col: str = "doc_id", shard_col: str = "shard"
) -> DataFrame:
    """Add or replace ``shard_col`` with each row's shard id, without a shuffle.

    Rows with equal keys, including null, share a shard. Keys are hashed as strings, so widening the
    key type doesn't change any assignment.
    """
    slot_col = unique_column_name(df, "_slot")
    shard_by_slot = split(lit(",".join(map(str, table.owners))), ",")
    lookup = (
        df.sparkSession.range(1, numPartitions=1)
        .select(posexplode(shard_by_slot))
        .select(
            col("pos").cast("long").alias(slot_col),
            col("col").cast("int").alias(shard_col),
        )
    )
    key_hash = xxhash64(lit(table.seed), col(key_col).cast("string"))
    with_slots = df.withColumn(slot_col, pmod(key_hash, lit(table.slots))).drop(
        shard_col
    )
    return with_slots.join(broadcast(lookup), slot_col, "left").drop(slot_col)


def write_shards(
    df: DataFrame, table: ShardTable, path: str, key_col: str = "doc_id"
) -> DataFrame:
    """Write ``df`` to the new directory ``path``, partitioned by ``shard``, and read it back.

    A large shard, such as one with a hot key, is written by several tasks. Empty shards get no
    partition directory.
    """
    sharded = assign_shards(df, table, key_col)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded.schema).parquet(path)


def find_rows_to_move(
    df: DataFrame, old_table: ShardTable, new_table: ShardTable, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that resharding would move, with their ``old_shard`` and ``new_shard``."""
    sharded = assign_shards(
        assign_shards(df, old_table, key_col, "old_shard"),
        new_table,
        key_col,
        "new_shard",
    )
    return sharded.filter("old_shard != new_shard")
