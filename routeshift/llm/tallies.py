"""Exact per-key sums over a corpus, with map-side aggregation for cases where a row-level shuffle would dominate."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from routeshift.llm.batches import LARGE_SLICE_BYTES, Columns, map_slices
from routeshift.llm.ragged import find_run_starts
from routeshift.llm.words import hash_strings, mix64
from routeshift.primitives.groups import summarize

_MAX_BUFFER_BYTES = 2**25


def _sum_by_key(tables: Iterable[pa.Table], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Sum tables by key in bounded memory. A key is emitted more than once only if the distinct keys do not fit."""

    def aggregate_tables(parts: list[pa.Table]) -> pa.Table:
        names = parts[0].column_names
        aggregations = [(name, "sum") for name in names[len(keys) :]]
        return (
            pa.concat_tables(parts)
            .group_by(keys, use_threads=False)
            .aggregate(aggregations)
            .rename_columns(names)
        )

    buffer, buffer_bytes = [], 0
    for table in tables:
        buffer = [*buffer, table]
        buffer_bytes = buffer_bytes + table.nbytes
        if buffer_bytes > _MAX_BUFFER_BYTES:
            buffer = [aggregate_tables(buffer)]
            buffer_bytes = buffer[0].nbytes
            if buffer_bytes > _MAX_BUFFER_BYTES * 3 // 4:
                yield buffer.pop()
                buffer_bytes = 0
    if buffer:
        yield aggregate_tables(buffer)


def _serialized(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _partition_partial_counts(
    count: Callable,
    keys: Sequence[str],
    shards: int,
    slices: Iterator[Sequence[pa.Array]],
) -> Iterator[Columns]:
    for table in filter(
        len,
        _sum_by_key(
            (pa.table(part) for arrays in slices for part in count(*arrays)), keys
        ),
    ):
        partition_key = table[keys[0]].combine_chunks()
        hashes = (
            mix64(partition_key.to_numpy())
            if pa.types.is_integer(partition_key.type)
            else hash_strings(partition_key)
        )
        shard_ids = (hashes % shards).astype(np.min_scalar_type(shards))
        order = np.argsort(shard_ids, kind="stable")
        sorted_table, starts = table.take(order), find_run_starts(shard_ids[order])
        payloads = [
            _serialized(sorted_table[start:end])
            for start, end in zip(starts, [*starts[1:], len(order)])
        ]
        yield {"shard": shard_ids[order[starts]].astype(np.int32), "packet": payloads}


def _merge_partial_counts(
    keys: Sequence[str], slices: Iterator[Sequence[pa.Array]]
) -> Iterator[Columns]:
    tables = (
        pa.ipc.open_stream(payload.as_py()).read_all()
        for (payloads,) in slices
        for payload in payloads
    )
    for batch in (
        batch for table in _sum_by_key(tables, keys) for batch in table.to_batches()
    ):
        yield dict(zip(batch.column_names, batch.columns))


def aggregate_counts(
    df: DataFrame,
    count: Callable[..., Iterable[Columns]],
    keys: str,
    sum_columns: Sequence[str],
) -> DataFrame:
    """Apply ``count`` to each slice and return 64-bit totals of ``sum_columns``, grouped by ``keys`` (a DDL schema).

    Each task pre-aggregates its counts and hash-partitions them by the first key into one compressed payload per
    shuffle partition. Reducers merge what fits in memory, and a final Spark aggregation merges the few remaining keys.
    """
    key_columns = [field.split()[0] for field in keys.split(",")]
    shards = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partial_counts_df = map_slices(
        df,
        partial(_partition_partial_counts, count, key_columns, shards),
        "shard int, packet binary",
        slice_bytes=LARGE_SLICE_BYTES,
    )
    schema = ", ".join([keys, *(f"{name} long" for name in sum_columns)])
    merged_df = map_slices(
        partial_counts_df.repartitionById(shards, "shard").select("packet"),
        partial(_merge_partial_counts, key_columns),
        schema,
    )
    return summarize(
        merged_df, key_columns, **{name: f"sum({name})" for name in sum_columns}
    )
