"""Loading the raw tables a job receives, by name, from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Redistribute ``df`` round-robin over all task slots when it has fewer partitions than slots.

    Meant for a scan that feeds costly row-level work (text cleaning over every row): a table
    stored as a few large row groups would otherwise be cleaned by a few tasks. A table read from
    many files or row groups already has enough partitions and is returned unchanged, so large
    inputs never pay for the extra shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df
