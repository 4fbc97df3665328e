"""A landed table that follows its source: only partitions that changed are landed again.

The landing folder holds runs of data and snapshots. A snapshot lists, for every partition, the folder
with its rows, their number and their digest. It is written last, so a run that was stopped leaves the
table as it was, and readers never see half of a change.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.landing import COMMIT_MARKER, committed_folders


def rows_digest(columns: list[str]) -> Column:
    """Digest of a group's rows, whatever their order; repeats count. Null equals null, and NaN equals NaN."""
    # A hash skips nulls, so their places are hashed too.
    values = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")).cast("string")
    return F.sha2(F.concat_ws("/", total(1), total(2), F.count(F.lit(1)).cast("string")), 256)


def _snapshots(spark: SparkSession, folder: str) -> list[str]:
    return committed_folders(spark, f"{folder}/snapshots/*/{COMMIT_MARKER}")


def read_landed(spark: SparkSession, folder: str) -> DataFrame | None:
    """The table as the latest snapshot has it; None if nothing is landed."""
    done = _snapshots(spark, folder)
    paths = [r.path for r in spark.read.parquet(done[-1]).select("path").collect()] if done else []  # one per partition
    return spark.read.parquet(*paths) if paths else None


def refresh_landing(export: DataFrame, folder: str, by: str) -> DataFrame:
    """Bring the table in ``folder`` up to date with ``export``, and report (by, row_count, status).

    A partition is all rows with one value of ``by``. Its status is ``new``, ``changed`` or ``unchanged``.
    Partitions that the export no longer has leave the table. Without any change nothing is written.
    """
    spark = export.sparkSession
    found = export.groupBy(by).agg(F.count(F.lit(1)).alias("row_count"), rows_digest(export.columns).alias("digest"))
    done = _snapshots(spark, folder)
    kind = found.schema[by].dataType.simpleString()
    before = spark.read.parquet(done[-1]) if done else spark.createDataFrame([], f"`{by}` {kind}, row_count long, digest string, path string")
    before = before.select(F.col(by).alias("_by"), F.col("digest").alias("_digest"), "path")
    status = F.when(F.col("_digest").isNull(), "new").when(F.col("_digest") == F.col("digest"), "unchanged").otherwise("changed")
    compared = found.join(before, F.col(by).eqNullSafe(F.col("_by")), "left").withColumn("status", status).checkpoint()

    run = f"{folder}/data/run-{uuid.uuid4().hex}"
    fresh = compared.where("status != 'unchanged'").select(F.col(by).alias("_by"), F.col("digest").alias("_part"))
    written = not fresh.isEmpty()
    if written:  # folders are named by digest, so any partition value gives a valid name
        (export.join(fresh, F.col(by).eqNullSafe(F.col("_by"))).drop("_by")
         .write.mode("errorifexists").partitionBy("_part").parquet(run))
    if written or compared.count() != before.count():
        path = F.when(F.col("status") == "unchanged", F.col("path")).otherwise(F.concat(F.lit(f"{run}/_part="), "digest"))
        compared.select(by, "row_count", "digest", path.alias("path")).write.mode("errorifexists").parquet(
            f"{folder}/snapshots/{len(done):08}-{uuid.uuid4().hex}")
    return compared.select(by, "row_count", "status")
