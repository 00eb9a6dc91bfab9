"""Helpers for running the library's Python functions on executors."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr, udf

from routeshift.workspace import new_persistent_path, write_bytes

_shipped_contexts: set[SparkContext] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's source to the executors so that it does not need to be installed on them."""
    if spark.sparkContext not in _shipped_contexts:
        path = f"{new_persistent_path(spark, 'code')}.zip"
        write_bytes(spark, path, _build_source_archive())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def apply_sequential_udf(
    spark: SparkSession, function: Callable, return_type: str, *input_exprs: str
) -> Column:
    """Apply ``function`` as a UDF to columns that hold one array per group.

    Intended for the few algorithms that SQL cannot run in linear time. Rows are transferred in Arrow batches,
    and the function is called once per group rather than once per element.
    """
    ship_library(spark)
    # Marked nondeterministic only to stop the optimiser from copying the call into filters and evaluating it twice.
    return udf(function, return_type, useArrow=True).asNondeterministic()(
        *map(expr, input_exprs)
    )


@cache
def _build_source_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(files("routeshift"), "routeshift"):
            archive.writestr(name, source)
    return buffer.getvalue()


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
