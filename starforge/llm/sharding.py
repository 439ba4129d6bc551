"""Assign rows to shards using Maglev consistent hashing."""

import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starforge.llm.columns import column, pack_row, unpack_row
from starforge.sources.tables import create_small_df

# Caps the size of the broadcast lookup table, which is independent of data volume.
MAX_SLOTS = 1 << 21


def build_maglev_table(
    shards: Iterable[str] | Mapping[str, float], n_slots: int = 65_537
) -> list[str]:
    """Build the Maglev lookup table mapping each slot to a shard (Eisenbud et al., 2016).

    Each shard name is hashed to an offset and a stride, which define its preference order over a
    prime number of slots. Shards take their next preferred free slot in round-robin order. Equally
    weighted shards differ by at most one slot, and adding or removing a shard reassigns few slots
    among the others. Pass a mapping to set weights: a shard with half the maximum weight gets a
    slot every other round. Input order and duplicate names do not affect the result. About 100
    slots per shard keep the imbalance within 1%.
    """
    weights = (
        dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1.0)
    )
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError("There must be shards, and their weights must be positive")
    if not len(weights) <= n_slots <= MAX_SLOTS or not _is_prime(n_slots):
        raise ValueError(
            f"The slots must be a prime between the shard count and {MAX_SLOTS}"
        )

    max_weight = max(weights.values())
    shard_states = [
        (name, weights[name] / max_weight, _slot_permutation(name, n_slots))
        for name in weights
    ]
    shard_states.sort()
    lookup_table, n_free = [None] * n_slots, n_slots
    for iteration in count():
        for name, rel_weight, preferences in shard_states:
            if math.floor((iteration + 1) * rel_weight) > math.floor(
                iteration * rel_weight
            ):
                lookup_table[
                    next(slot for slot in preferences if lookup_table[slot] is None)
                ] = name
                n_free -= 1
                if not n_free:
                    return lookup_table


def assign_shards(
    df: DataFrame, lookup_table: list[str], key_cols: Iterable[str] = ("doc_id",)
) -> DataFrame:
    """Add the ``slot`` that each row's key hashes to and its ``shard`` from the lookup table.

    The table is broadcast, so assignment takes constant time per row and needs no shuffle. Keys
    are cast to strings before hashing, so the shard depends only on the key value and the table.
    Null keys and strings of any length are supported, equal keys map to the same shard, and an
    empty input returns an empty DataFrame.
    """
    if not 0 < len(lookup_table) <= MAX_SLOTS:
        raise ValueError(f"A table has between 1 and {MAX_SLOTS} slots")
    lookup_df = create_small_df(
        df.sparkSession, enumerate(lookup_table), "slot bigint, shard string"
    )
    key_hash = F.xxhash64(*(column(name).cast("string") for name in key_cols))
    slotted_df = df.select(
        pack_row(df), F.pmod(key_hash, F.lit(len(lookup_table))).alias("slot")
    )
    return unpack_row(slotted_df.join(F.broadcast(lookup_df), "slot"), "slot", "shard")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows as Parquet, partitioned by ``shard``. The path must not already exist.

    The rebalance hint produces one file per small shard and splits large shards across tasks.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _slot_permutation(shard_name: str, n_slots: int) -> Iterator[int]:
    offset = xxh64_intdigest(shard_name.encode(), seed=0) % n_slots
    stride = xxh64_intdigest(shard_name.encode(), seed=1) % (n_slots - 1) + 1
    return ((offset + stride * rank) % n_slots for rank in range(n_slots))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )
