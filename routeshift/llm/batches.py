"""Run NumPy and Arrow code over DataFrame partitions in size-limited slices of rows."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, make_valid_utf8

from routeshift.primitives.python_tasks import ship_library

# Per-character processing uses tens of bytes per byte of text, and is fastest when that fits in the CPU cache.
SMALL_SLICE_BYTES = 2**19
# Larger slices amortise work that is done once per distinct word in a slice.
LARGE_SLICE_BYTES = 2**22
# Tokenizers and tries allocate hundreds of bytes per token, so they need smaller slices.
TINY_SLICE_BYTES = 2**16

Columns = Mapping[str, np.ndarray | pa.Array | list]


def column(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def sanitize_text_column(name: str) -> Column:
    """Return the column as non-null, valid UTF-8 text, as batch functions expect."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def batch_column(
    spark: SparkSession,
    func: Callable[..., Columns],
    schema: str,
    *inputs: Column | str,
    slice_bytes: int = SMALL_SLICE_BYTES,
) -> Column:
    """Apply ``func`` to Arrow arrays of the ``inputs`` and return a struct column with the given ``schema``.

    Only the inputs are serialized to Python. The function is broadcast with any model bound to it, so each worker
    deserializes it once and reuses it, including its caches, across tasks.
    """
    broadcast_func = _broadcast_function(spark, func)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for arrays in _iter_slices(
            (batch if isinstance(batch, tuple) else (batch,) for batch in batches),
            slice_bytes,
        ):
            yield pa.record_batch(dict(broadcast_func.value(*arrays))).to_struct_array()
        _release_memory()

    # Marked nondeterministic only to stop the optimiser from inlining the UDF into filters and evaluating it twice.
    return arrow_udf(apply, schema).asNondeterministic()(*inputs)


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[Sequence[pa.Array]]], Iterable[Columns]],
    schema: str,
    *,
    slice_bytes: int = SMALL_SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of column slices, and return the rows it yields."""
    broadcast_func = _broadcast_function(df.sparkSession, func)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = _iter_slices((batch.columns for batch in batches), slice_bytes)
        yield from (
            pa.record_batch(dict(columns)) for columns in broadcast_func.value(slices)
        )
        _release_memory()

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. Use only when group size has a known bound."""
    broadcast_func = _broadcast_function(df.sparkSession, func)
    # Repartition explicitly: Spark would coalesce the groups into few tasks by byte size, a poor proxy for their cost.
    spark = df.sparkSession
    num_partitions = max(
        2 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        df.repartition(num_partitions, key)
        .groupBy(key)
        .applyInArrow(lambda group: broadcast_func.value(group), schema)
    )


def carried(keep: Sequence[str]) -> list[Column]:
    """Alias the passthrough columns to avoid name collisions with an operator's intermediate columns."""
    return [column(name).alias(f"carried{i}") for i, name in enumerate(keep)]


def select_with_passthrough(
    df: DataFrame, keep: Sequence[str], *result_exprs: str
) -> DataFrame:
    """Select the :func:`carried` columns under their original names, then SQL expressions, which win name conflicts."""
    result_names = {name.lower() for name in df.selectExpr(*result_exprs).columns}
    passthrough = [
        col(f"carried{i}").alias(name)
        for i, name in enumerate(keep)
        if name.lower() not in result_names
    ]
    return df.select(*passthrough, *map(expr, result_exprs))


def select_with_results(
    df: DataFrame, keep: Sequence[str], results: Column
) -> DataFrame:
    """Select the passthrough columns followed by the fields of the ``results`` struct."""
    return select_with_passthrough(
        df.select(*carried(keep), results.alias("results")), keep, "results.*"
    )


def slice_batch(
    arrays: Sequence[pa.Array], max_bytes: int
) -> Iterator[Sequence[pa.Array]]:
    """Split a batch recursively until each slice fits in ``max_bytes`` or has a single row."""
    num_rows = len(arrays[0])
    num_slices = min(num_rows, sum(array.nbytes for array in arrays) // max_bytes + 1)
    if num_slices <= 1:
        yield arrays
        return
    for i in range(num_slices):
        yield from slice_batch(
            [
                array[num_rows * i // num_slices : num_rows * (i + 1) // num_slices]
                for array in arrays
            ],
            max_bytes,
        )


def _iter_slices(
    batches: Iterable[Sequence[pa.Array]], max_bytes: int
) -> Iterator[Sequence[pa.Array]]:
    """Yield each batch's slices, first releasing memory left by the previous batch or the previous job's model."""
    for arrays in batches:
        _release_memory()
        yield from slice_batch(arrays, max_bytes)


def _release_memory() -> None:
    """Release unused memory. Workers outlive tasks, and Arrow and the C heap would each retain their peak, unshared."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def _broadcast_function(spark: SparkSession, func: Callable) -> Broadcast:
    ship_library(spark)
    return spark.sparkContext.broadcast(func)
