"""Hash-partition many small records into buckets that fit in memory, shuffling them as compressed Arrow batches.

With one Spark row per word, the row overhead far exceeds the data. Instead, each task serializes a bucket's records
into a single row, and Spark shuffles and groups those rows.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.llm.arrays import (
    Batches,
    coalesce_batches,
    mix64,
    release_memory,
    run_starts,
)

Emit = Callable[[Batches], Iterator[pa.RecordBatch]]
Step = Callable[[pa.RecordBatch], pa.RecordBatch]

MAX_FAN_OUT = 1024
# Combining and serializing records uses about 10x their size in memory.
_BUFFER_BYTES = 8 << 20
_PACKED_SCHEMA = "bucket int, records binary"


def _pack(
    records: pa.RecordBatch, n_buckets: int, stride: int, sender_id: int
) -> pa.RecordBatch:
    """Serialize records into one row per group of `stride` buckets. `sender_id` picks each group's destination."""
    bucket_ids = (mix64(records["key"].to_numpy()) % np.uint64(n_buckets)).astype(
        np.int64
    )
    group_ids = (bucket_ids // stride).astype(np.min_scalar_type(n_buckets // stride))
    order = np.argsort(group_ids, kind="stable")
    records = records.take(order)
    group_ids = group_ids[order]
    group_starts = run_starts(group_ids)
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    payloads = []
    for start, end in pairwise([*group_starts, len(records)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
            writer.write_batch(records.slice(start, end - start))
        payloads.append(sink.getvalue().to_pybytes())
    base_buckets = group_ids[group_starts].astype(np.int64) * stride
    destinations = (
        base_buckets + sender_id % np.minimum(stride, n_buckets - base_buckets)
    ).astype(np.int32)
    return pa.record_batch(
        {"bucket": destinations, "records": pa.array(payloads, pa.binary())}
    )


def _unpack(rows: pa.Table) -> pa.RecordBatch:
    release_memory()
    options = pa.ipc.IpcReadOptions(use_threads=False)
    streams = (
        pa.ipc.open_stream(payload.as_buffer(), options=options)
        for payload in rows["records"]
    )
    return pa.concat_batches([stream.read_next_batch() for stream in streams])


def _shuffle_and_apply(
    packed: DataFrame, step: Step, n_buckets: int, stride: int
) -> DataFrame:
    def repack(rows: pa.Table) -> pa.Table:
        # Shuffle order is nondeterministic. Sort so that a retried task routes every record to the same destination.
        records = _unpack(rows.sort_by("records"))
        return pa.table(
            _pack(step(records), n_buckets, stride, rows["bucket"][0].as_py())
        )

    return packed.groupBy("bucket").applyInArrow(repack, _PACKED_SCHEMA)


def _identity(records: pa.RecordBatch) -> pa.RecordBatch:
    return records


def apply_in_buckets(
    df: DataFrame,
    emit: Emit,
    steps: Sequence[Step],
    schema: str,
    n_buckets: int,
    combine: Step = _identity,
    fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Map rows to records with `emit`, then apply each step to one bucket of records at a time.

    Records are hash-partitioned by their integer `key` column. Each intermediate step returns records for the next;
    the final step returns rows matching `schema`.

    When `n_buckets` exceeds `fan_out`, the shuffle runs in multiple rounds to keep packed rows large regardless of the
    bucket count. `combine` runs on the emitted records before each round. If it keeps one record per key and salts the
    rest, a bucket receives at most about `fan_out` records per key, even for hot keys. Salts depend on row order, so
    each partition of `df` must have a deterministic order, e.g. from a stored table or a sort.
    """
    strides = [1]
    while strides[0] * fan_out < n_buckets:
        strides.insert(0, strides[0] * fan_out)

    def pack_partition(batches: Batches) -> Batches:
        for batch_index, records in enumerate(
            coalesce_batches(emit(batches), _BUFFER_BYTES)
        ):
            yield _pack(
                combine(records),
                n_buckets,
                strides[0],
                TaskContext.get().partitionId() + batch_index,
            )

    def route(packed: DataFrame, combiner: Step) -> DataFrame:
        for stride in strides[1:]:
            packed = _shuffle_and_apply(packed, combiner, n_buckets, stride)
        return packed

    # The first step has the most records, so use one task per bucket. Hash partitioning would give some tasks several.
    packed = route(
        df.mapInArrow(pack_partition, _PACKED_SCHEMA), combine
    ).repartitionById(n_buckets, F.col("bucket"))
    for step in steps[:-1]:
        packed = route(
            _shuffle_and_apply(packed, step, n_buckets, strides[0]), _identity
        )
    return packed.groupBy("bucket").applyInArrow(
        lambda rows: pa.table(steps[-1](_unpack(rows))), schema
    )


def salt_keys(
    records: pa.RecordBatch, mask: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Salt the keys selected by `mask` to spread them across all buckets, and replace the given columns."""
    keys = records["key"].to_numpy()
    keys = keys ^ (np.cumsum(mask) * mask).astype(keys.dtype)
    return pa.record_batch(
        dict(zip(records.column_names, records.columns, strict=True))
        | columns
        | {"key": keys}
    )
