"""Key collision detection for workloads that generate many records per input row.

Band keys and minimizers outnumber documents by orders of magnitude, and nearly all of them are unique. They are
packed into binary values for the shuffle, and only colliding records are materialised as Spark rows.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from showtide.functions.arrays import stripes
from showtide.llm.batches import mix64, run_start_mask, text_bytes, to_binary
from showtide.llm.tables import get_shuffle_partitions

RecordMaker = Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]]

_RECORDS_PER_BATCH = 400_000
_RECORDS_PER_OVERFLOW_ROW = 1024
_TYPES_BY_SIZE = {4: "int", 8: "long"}


def find_colliding_records(
    df: DataFrame, make_records: RecordMaker, dtype: np.dtype, expected: int
) -> DataFrame:
    """Return the records generated from `df` that share their 64-bit `key` with a different record.

    All fields must be integers. Identical records do not collide with each other and may be returned more than once.
    `expected` is the estimated record count and only sets the number of buckets. To avoid skew from hot keys, each
    batch sends at most two records per key to that key's bucket. The rest are already known to collide and are
    distributed across all buckets.
    """
    buckets = max(
        -(-expected // _RECORDS_PER_BATCH), 4 * get_shuffle_partitions(df.sparkSession)
    )

    def partition_records(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in _coalesce_batches(make_records(batches)):
            yield from _pack_into_buckets(_sort_and_dedup(records), buckets)

    def find_bucket_collisions(bucket: pa.Table) -> pa.Table:
        data, offsets = text_bytes(bucket["records"].combine_chunks())
        records = data.view(dtype)
        is_overflow = np.repeat(
            bucket["known"].to_numpy(), np.diff(offsets) // dtype.itemsize
        )
        candidates = _sort_and_dedup(records.compress(~is_overflow))
        is_start = run_start_mask(candidates["key"])
        collisions = np.concatenate(
            [
                records.compress(is_overflow),
                candidates.compress(~(is_start & np.roll(is_start, -1))),
            ]
        )
        return pa.table(
            {name: np.ascontiguousarray(collisions[name]) for name in dtype.names}
        )

    schema = ", ".join(
        f"{name} {_TYPES_BY_SIZE[dtype[name].itemsize]}" for name in dtype.names
    )
    packed_df = df.mapInArrow(
        partition_records, "bucket long, known boolean, records binary"
    )
    return packed_df.groupBy("bucket").applyInArrow(find_bucket_collisions, schema)


def _coalesce_batches(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch)
        count += len(batch)
        if count >= _RECORDS_PER_BATCH:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def _uniform_keys(records: np.ndarray) -> np.ndarray:
    """Rehash keys across the full 64-bit range, since keys selected as minima are biased towards small values."""
    return mix64(records["key"].astype(np.uint64))


def _sort_and_dedup(records: np.ndarray) -> np.ndarray:
    """Sort records by hashed key and drop consecutive duplicates."""
    records = records.take(np.argsort(_uniform_keys(records)))
    return records.compress(run_start_mask(records))


def _pack_into_buckets(records: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    is_overflow = np.zeros(len(records), bool)
    is_overflow[2:] = records["key"][2:] == records["key"][:-2]
    candidates = records.compress(~is_overflow)
    overflow = records.compress(is_overflow)

    bucket_ids = ((_uniform_keys(candidates) >> 32) * buckets >> 32).astype(np.int64)
    starts = np.flatnonzero(run_start_mask(bucket_ids))
    values = to_binary(
        candidates.view(np.uint8),
        np.append(starts, len(candidates)) * candidates.itemsize,
    )
    yield pa.record_batch(
        {
            "bucket": bucket_ids[starts],
            "known": np.zeros(len(starts), bool),
            "records": values,
        }
    )

    if chunks := [
        overflow[rows].tobytes()
        for rows in stripes(len(overflow), _RECORDS_PER_OVERFLOW_ROW)
    ]:
        overflow_bucket_ids = [zlib.crc32(chunk) % buckets for chunk in chunks]
        yield pa.record_batch(
            {
                "bucket": overflow_bucket_ids,
                "known": [True] * len(chunks),
                "records": chunks,
            }
        )
