"""Write sorted, compressed Parquet datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from routeshift.primitives.groups import sort_rows
from routeshift.sources.releases import publishing


def order_for_export(df: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last. Spark uses range partitioning, so part files in name order are in key order."""
    return sort_rows(df, sort_keys) if sort_keys else df


def write_parquet(df: DataFrame, path: str, compression: str = "gzip") -> DataFrame:
    """Write a dataset to a new folder, and return a DataFrame that reads from it."""
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_parquet(
    df: DataFrame, folder: str, name: str, compression: str = "snappy"
) -> DataFrame:
    """Write or replace the dataset ``NAME.parquet`` in a folder, and return a DataFrame that reads from it."""
    with publishing(df.sparkSession, folder) as staging_dir:
        df.write.parquet(f"{staging_dir}/{name}.parquet", compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}.parquet")
