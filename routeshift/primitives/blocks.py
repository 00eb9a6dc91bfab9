"""Bucket large tables by blocks of consecutive rows so they can be joined and aggregated without being shuffled.

A call takes several times more bytes in a shuffle than in storage. Once trips and stops are too large to broadcast, it
is therefore cheaper to write the calls once, bucketed by block, and shuffle only the trips and stops that each block
references. Row order affects performance but never results: the saving is greatest when calls are clustered by trip
and trips by route, as they are in a timetable export.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from routeshift.workspace import absolute_path, new_temp_path

BLOCK_COLUMN = "_block"
ROWS_PER_BLOCK = 2**18

_BUCKETS_SETTING = "routeshift.blocks.buckets"
_MAX_BUCKETS = 100_000
_UNKNOWN_BYTES = 2**62
_BYTES_PER_BUCKET = 2**21
_BYTES_PER_PARTITION = 2**23
_BYTES_PER_TASK = 2**24


def estimate_partition_count(n_bytes: int, target_bytes: int, least: int) -> int:
    """Return the bucket or partition count for about ``target_bytes`` each, or ``least`` if the size is unknown."""
    return (
        least
        if n_bytes >= _UNKNOWN_BYTES
        else max(least, min(n_bytes // target_bytes, _MAX_BUCKETS))
    )


def create_block_session(spark: SparkSession, n_bytes: int) -> SparkSession:
    """Return a copy of the session with :func:`stage_in_blocks` enabled, tuned for a table of ``n_bytes``.

    The task count scales with table size to keep per-task memory bounded. The original session is not modified.
    """
    session = spark.newSession()
    # A builder can set application-level configs on a running session, and those must be copied too.
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    settings = {
        _BUCKETS_SETTING: estimate_partition_count(
            n_bytes, _BYTES_PER_BUCKET, spark.sparkContext.defaultParallelism
        ),
        "spark.sql.shuffle.partitions": estimate_partition_count(
            n_bytes, _BYTES_PER_PARTITION, n_partitions
        ),
        # Allow a join on (block, key) to use tables bucketed by block alone.
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
        # Let each task write its few buckets or partition directories concurrently to avoid a sort.
        "spark.sql.maxConcurrentOutputFileWriters": 32,
    }
    for name in (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ):
        configured_bytes = (
            spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
                spark.conf.get(name)
            )
        )
        settings[name] = min(configured_bytes, _BYTES_PER_TASK)
    for name, value in settings.items():
        session.conf.set(name, str(value))
    return session


def is_block_session(spark: SparkSession) -> bool:
    return spark.conf.get(_BUCKETS_SETTING, None) is not None


def bind_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind a DataFrame to another session in the same application, so it runs with that session's configuration."""
    return (
        spark.range(0).limit(0).drop("id").unionByName(rows, allowMissingColumns=True)
    )


def stage_in_buckets(
    rows: DataFrame, keys: Sequence[str], n_buckets: int, label: str
) -> DataFrame:
    """Stage rows as a bucketed table, so joins and aggregations on ``keys`` can avoid a shuffle."""
    spark = rows.sparkSession
    table_name = f"routeshift_{uuid4().hex}"
    path = absolute_path(spark, new_temp_path(spark, label))
    rows.write.bucketBy(n_buckets, *keys).saveAsTable(
        table_name, "parquet", path=path, compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        # The table is external, so dropping it removes only the catalog entry.
        spark.sql(f"DROP TABLE {table_name}")


def stage_in_blocks(rows: DataFrame) -> DataFrame:
    """Add ``BLOCK_COLUMN`` and stage the rows bucketed by it. No-op outside a :func:`create_block_session` session."""
    spark = rows.sparkSession
    if block_key(rows) or not is_block_session(spark):
        return rows
    with_block_id = rows.selectExpr(
        "*", f"monotonically_increasing_id() DIV {ROWS_PER_BLOCK} AS {BLOCK_COLUMN}"
    )
    return stage_in_buckets(
        with_block_id, [BLOCK_COLUMN], int(spark.conf.get(_BUCKETS_SETTING)), "blocks"
    )


def block_key(rows: DataFrame) -> list[str]:
    """Return the column to select or group by to preserve :func:`stage_in_blocks` bucketing, or ``[]`` if absent."""
    return [BLOCK_COLUMN] if BLOCK_COLUMN in rows.columns else []
