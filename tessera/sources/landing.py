"""Landed tables: write a result once to the shared work folder and read it back.

``land_copy`` writes a fresh copy per run (outputs that must be written). ``land_once`` keeps one
committed copy per landing folder: a rerun reuses it, and a run stopped partway leaves an
uncommitted attempt that is ignored, so rows are never landed twice.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.session import fresh_path, workspace

COMMIT_MARKER = "_SUCCESS"


def land_copy(df: DataFrame, name: str, fmt: str = "parquet", partition_by=None) -> DataFrame:
    """Write ``df`` to a new folder below the workspace and return the table read back from it."""
    spark = df.sparkSession
    path = fresh_path(spark, name)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return spark.read.format(fmt).load(path)


def source_tag(location: str) -> str:
    """Short stable tag of a source location, so landings of different sources never mix."""
    return hashlib.sha1(os.path.abspath(location).encode()).hexdigest()[:12]


def landing_folder(spark: SparkSession, name: str, source: str) -> str:
    return f"{workspace(spark)}/tessera/landed/{name}-{source_tag(source)}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders holding a commit marker, for a glob ``pattern`` that ends in the marker's name."""
    jvm, fs = _fs(spark, pattern)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(pattern))
    return [] if found is None else sorted(str(s.getPath().getParent().toString()) for s in found)


def committed_attempts(spark: SparkSession, folder: str) -> list[str]:
    """Attempt folders below ``folder`` whose write finished (commit marker present), sorted."""
    return committed_folders(spark, f"{folder}/attempt-*/{COMMIT_MARKER}")


def land_once(df: DataFrame, folder: str, fmt: str = "parquet") -> tuple[DataFrame, bool]:
    """Land ``df`` in ``folder`` unless a committed copy exists; return (table, written_now)."""
    spark = df.sparkSession
    done = committed_attempts(spark, folder)
    if done:
        return spark.read.format(fmt).load(done[0]), False
    attempt = f"{folder}/attempt-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").format(fmt).save(attempt)
    done = committed_attempts(spark, folder)
    return spark.read.format(fmt).load(done[0]), True
