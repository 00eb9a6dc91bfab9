"""Read a landing folder as a stream and start streaming queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from routeshift.session import temporary_settings
from routeshift.sources.schemas import TABLES, to_ddl

_STATE_STORE = "spark.sql.streaming.stateStore"


def read_table_stream(
    spark: SparkSession, landing_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream an input table's Parquet files as they arrive, at most ``files_per_batch`` per micro-batch."""
    reader = spark.readStream.schema(to_ddl(TABLES[table])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(landing_dir)


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state store options for a streaming job.

    Attributes:
        interval: Processing-time trigger interval, such as ``"1 minute"``. If unset, the job processes all
            available files and then stops.
        state_partitions: Number of state store partitions, fixed when the job first starts. Defaults to the
            session's number of shuffle partitions.
    """

    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, job_dir: str
    ) -> StreamingQuery:
        """Start a query with the RocksDB state store, so its state can exceed executor memory."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = {
            f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
            f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session config when it starts, so the caller's settings can be restored immediately.
        with temporary_settings(spark, settings):
            return (
                writer.option("checkpointLocation", f"{job_dir}/checkpoint")
                .trigger(**trigger)
                .start()
            )


AVAILABLE_NOW = StreamOptions()
