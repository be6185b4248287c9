"""Find records with duplicate keys in a very large set of small records.

Nearly all keys are unique, so records are shuffled in packed blocks and only those that collide are
expanded into rows. Each task sends one record per key to that key's bucket. The rest are spread
over all buckets and resolved with a salted join, so hot keys do not cause skew.

With very many buckets, blocks would shrink to single records. In that case, records are shuffled to
coarse buckets first and then repacked for finer ones.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troygram.llm.arrays import Ragged, run_offsets, mix64
from troygram.llm.steps import (
    compute_bucket_count,
    join_materialized,
    materialize_with_cleanup,
)

_BLOCK_SCHEMA = "bucket long, is_first boolean, records binary"
_RECORDS_PER_BATCH = 2**19

# Record packing depends on row order. If the order changes when a lost task is retried, as it can
# after a shuffle, Spark must not mix blocks from the two attempts.
_SHUFFLE_CHECKSUM_CONFIGS = (
    "spark.sql.shuffle.orderIndependentChecksum.enabled",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch",
)

RecordEmitter = Callable[[Iterable[pa.RecordBatch]], Iterable[np.ndarray]]


def make_records(
    key: np.ndarray, owner: np.ndarray, **details: np.ndarray
) -> np.ndarray:
    """Build a structured array of 64-bit keys, owner ids and any additional integer fields."""
    # Reserve the key's lowest bit to flag keys already found to be shared within a task.
    fields = {"key": mix64(key) & ~np.uint64(1), "owner": owner, **details}
    records = np.empty(
        len(key), [(name, values.dtype) for name, values in fields.items()]
    )
    for name, values in fields.items():
        records[name] = values
    return records


def find_shared_keys(
    df: DataFrame,
    emit: RecordEmitter,
    expected: int,
    details: Sequence[tuple[str, str]] = (),
    fan_out: int = 2**13,
) -> DataFrame:
    """Apply ``emit`` to ``df`` and return the records that share a key with a different record.

    Columns: ``owner``, the ``details`` (given with their NumPy types) and ``leader``, the key's
    minimum owner. A record may appear more than once. ``expected`` estimates the total emitted.
    """
    dtype = np.dtype([("key", "u8"), ("owner", "i8"), *details])
    n_buckets = compute_bucket_count(df.sparkSession, expected, _RECORDS_PER_BATCH)

    def pack_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _coalesce_arrays(emit(batches)):
            records, leader_idx, group_ids = _group_by_key(records)
            differs_from_leader = records != records[leader_idx][group_ids]
            firsts = records[leader_idx]
            firsts["key"][group_ids[differs_from_leader]] |= np.uint64(1)
            yield _blocks(firsts, min(n_buckets, fan_out), is_first=True)
            yield _blocks(
                records[differs_from_leader], min(n_buckets, fan_out), is_first=False
            )

    def find_collisions(blocks: pa.Table) -> pa.Table:
        packed = Ragged.of_bytes(blocks["records"], dtype)
        is_first = np.repeat(blocks["is_first"].to_numpy(), packed.lengths)
        firsts, leader_idx, group_ids = _group_by_key(packed.values[is_first])
        is_shared = np.zeros(len(leader_idx), bool)
        is_shared[
            group_ids[
                (firsts != firsts[leader_idx][group_ids]) | (firsts["key"] & 1 == 1)
            ]
        ] = True
        shared_idx = np.flatnonzero(is_shared[group_ids])
        matches = np.concatenate([firsts[shared_idx], packed.values[~is_first]])
        matches["key"] >>= 1
        n_unresolved = len(matches) - len(shared_idx)
        return pa.table(
            {name: matches[name].astype(np.int64) for name in dtype.names}
            | {
                "leader": pa.array(
                    np.pad(
                        firsts["owner"][leader_idx[group_ids[shared_idx]]],
                        (0, n_unresolved),
                    ),
                    mask=np.arange(len(matches)) >= len(shared_idx),
                ),
                "leads": np.pad(
                    leader_idx[group_ids[shared_idx]] == shared_idx, (0, n_unresolved)
                ),
            }
        )

    fields = "".join(f"{name} long, " for name in dtype.names)
    blocks_df = df.mapInArrow(pack_records, _BLOCK_SCHEMA)
    n_coarse = fan_out
    while n_coarse < n_buckets:
        n_fine = min(n_buckets, n_coarse * fan_out)
        blocks_df = _rebucket_blocks(blocks_df, dtype, n_buckets // n_coarse, n_fine)
        n_coarse = n_fine
    collisions_df = blocks_df.groupBy("bucket").applyInArrow(
        find_collisions, fields + "leader long, leads boolean"
    )
    shared_df = materialize_with_cleanup(
        collisions_df, "shared-keys", _SHUFFLE_CHECKSUM_CONFIGS
    )
    leaders_df = shared_df.where("leads").select("key", "leader")
    resolved_df = join_materialized(
        shared_df.where(F.isnull("leader")).drop("leader"), leaders_df, "key", "inner"
    )
    return (
        shared_df.where(F.isnotnull("leader"))
        .unionByName(resolved_df)
        .drop("key", "leads")
    )


def _rebucket_blocks(
    blocks_df: DataFrame, dtype: np.dtype, n_salts: int, n_buckets: int
) -> DataFrame:
    """Repack records into ``n_buckets`` finer buckets, salting each coarse one ``n_salts`` ways."""

    def repack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_first in (True, False):
                records = batch["records"].filter(pc.equal(batch["is_first"], is_first))
                yield _blocks(
                    Ragged.of_bytes(records, dtype).values, n_buckets, is_first
                )

    salted_df = blocks_df.repartition("bucket", F.pmod(F.xxhash64("records"), n_salts))
    return salted_df.sortWithinPartitions("bucket", "is_first").mapInArrow(
        repack, _BLOCK_SCHEMA
    )


def _coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        size += len(array)
        if size >= _RECORDS_PER_BATCH:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)


def _group_by_key(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return key-sorted records, the index of each key's minimum owner and per-record group ids."""
    records = records.take(np.argsort(records["key"]))
    owners = Ragged(records["owner"], run_offsets(records["key"] >> 1))
    group_ids = owners.rows()
    min_owner_idx = np.flatnonzero(
        owners.values
        == np.minimum.reduceat(owners.values, owners.offsets[:-1])[group_ids]
    )
    return records, min_owner_idx[run_offsets(group_ids[min_owner_idx])[:-1]], group_ids


def _blocks(records: np.ndarray, n_buckets: int, is_first: bool) -> pa.RecordBatch:
    """Pack one row per bucket, bucketing a key's first record by key and others by key and owner."""
    hashes = (
        records["key"]
        if is_first
        else mix64(records["key"] + records["owner"].astype(np.uint64))
    )
    order = np.argsort(hashes, kind="stable")
    if not is_first:
        order = order[run_offsets(records[order])[:-1]]
    buckets = ((hashes[order] >> 32) * np.uint64(n_buckets) >> 32).astype(np.int64)
    offsets = run_offsets(buckets)
    return pa.record_batch(
        {
            "bucket": buckets[offsets[:-1]],
            "is_first": np.full(len(offsets) - 1, is_first),
            "records": Ragged(records.take(order), offsets).to_binary(),
        }
    )
