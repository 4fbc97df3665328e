"""Keep the latest good copy of every fetched page as fetches stream in, in any order.

Fetch records arrive as Parquet files in a folder and are read with Structured Streaming. The
stream keeps no state: each micro-batch reduces its own usable fetches to the newest per
(topic, page_key) (ties: larger page_id). Winners not newer than a copy already landed are
dropped by an anti-join on key columns only, and the rest are appended to the landed table under
``batch=<id>/attempt-<uuid>``. Readers take the newest row per key over all committed attempts, so
an older fetch arriving late never replaces a newer one, and the state store never holds page
bodies. A batch replayed after a crash finds its committed attempt and writes nothing; the
checkpoint folder lets a stopped job resume without losing or repeating keys.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import latest_per_key
from tessera.sources.landing import COMMIT_MARKER, committed_folders, landing_folder

PAGE_SCHEMA = ("page_id long, topic string, page_key string, url string, fetched_at timestamp_ntz, "
               "http_status int, html string")
LATEST_COLUMNS = ("topic", "page_key", "page_id", "url", "fetched_at", "html")
KEYS = ("topic", "page_key")


def newest_in_batch(fetches: DataFrame) -> DataFrame:
    """The newest usable fetch per key within one batch of fetches (ties: larger page_id)."""
    good = fetches.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    return latest_per_key(good.select(*LATEST_COLUMNS), list(KEYS), ["fetched_at", "page_id"])


def _batch_id(folder: str, part: str) -> int:
    """The number in the ``<part>=<n>`` component of a committed attempt folder."""
    return int(folder.rstrip("/").split(f"{part}=")[1].split("/")[0])


def _landed_folders(spark: SparkSession, landed: str) -> tuple[list[str], int]:
    """Committed folders that together hold every landed row: the latest committed snapshot (if
    any) and the committed batches after the last batch it covers; also that batch number."""
    snapshots = committed_folders(spark, f"{landed}/snapshot=*/attempt-*/{COMMIT_MARKER}")
    covered, base = -1, []
    if snapshots:
        latest = max(snapshots, key=lambda f: _batch_id(f, "snapshot"))
        covered, base = _batch_id(latest, "snapshot"), [latest]
    batches = [f for f in committed_folders(spark, f"{landed}/batch=*/attempt-*/{COMMIT_MARKER}")
               if _batch_id(f, "batch") > covered]
    last = max([covered] + [_batch_id(f, "batch") for f in batches])
    return base + batches, last


def _not_older_than_landed(best: DataFrame, spark: SparkSession, landed: str) -> DataFrame:
    """Rows of ``best`` with no landed copy of the same key that is as new or newer."""
    dirs, _ = _landed_folders(spark, landed)
    if not dirs:
        return best
    known = spark.read.parquet(*dirs).select(
        *[F.col(k).alias(f"_{k}") for k in KEYS], F.col("fetched_at").alias("_f"), F.col("page_id").alias("_p"))
    newer = (F.col("_f") > F.col("fetched_at")) | ((F.col("_f") == F.col("fetched_at")) & (F.col("_p") >= F.col("page_id")))
    cond = [F.col(k) == F.col(f"_{k}") for k in KEYS] + [newer]
    return best.join(known, cond, "left_anti")


def _upsert(landed: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{landed}/batch={batch_id:012d}"
        if committed_folders(spark, f"{folder}/attempt-*/{COMMIT_MARKER}"):
            return
        rows = _not_older_than_landed(newest_in_batch(batch), spark, landed)
        rows.write.mode("errorifexists").parquet(f"{folder}/attempt-{uuid.uuid4().hex}")
    return write_batch


def run_stream(spark: SparkSession, source_dir: str, landed: str, checkpoint: str,
               file_glob: str | None = None, files_per_trigger: int | None = None,
               recursive: bool = False) -> None:
    """Process every fetch file present now (``availableNow``) and return when done.

    ``recursive`` also picks up files in sub-folders (for example one folder per delivery).
    """
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    fetches = reader.parquet(source_dir)
    query = (fetches.writeStream.foreachBatch(_upsert(landed)).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_landed(spark: SparkSession, landed: str) -> DataFrame:
    """The landed table: the newest row per key over the latest snapshot and later batches."""
    dirs, _ = _landed_folders(spark, landed)
    if not dirs:
        return spark.createDataFrame([], "topic string, page_key string, page_id long, url string, "
                                         "fetched_at timestamp_ntz, html string")
    rows = spark.read.parquet(*dirs).select(*LATEST_COLUMNS)
    return latest_per_key(rows, list(KEYS), ["fetched_at", "page_id"])


def compact_landed(spark: SparkSession, landed: str) -> DataFrame:
    """Write the current newest row per key as a snapshot covering every batch landed so far.

    Later reads (and the stream's check against landed keys) start from the newest snapshot and
    only add the batches after it, so superseded copies stop costing reads. Nothing is deleted; a
    snapshot interrupted before its commit marker is ignored. Run it between stream runs.
    """
    dirs, last = _landed_folders(spark, landed)
    if not dirs:
        return read_landed(spark, landed)
    folder = f"{landed}/snapshot={last:012d}"
    if not committed_folders(spark, f"{folder}/attempt-*/{COMMIT_MARKER}"):
        read_landed(spark, landed).write.mode("errorifexists").parquet(f"{folder}/attempt-{uuid.uuid4().hex}")
    return read_landed(spark, landed)


def run_latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetched-pages table of ``data_dir`` into a landed latest-page table."""
    # A table is a folder of part files, each read once, or a single file. A single file that was
    # replaced is a new source, since the stream would take its path for one already read.
    table = f"{data_dir.rstrip('/')}/scraped_pages.parquet"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    if status.isDirectory():
        source, folder, name = table, table, None
    else:
        source, folder, name = f"{table}@{status.getLen()}-{status.getModificationTime()}", data_dir, "scraped_pages.parquet"
    base = landing_folder(spark, "latest_pages", source)
    run_stream(spark, folder, f"{base}/table", f"{base}/checkpoint", file_glob=name)
    return read_landed(spark, f"{base}/table")


# The same answer in plain SQL (DuckDB dialect) over the raw fetch table, for independent checks.
LATEST_PAGES_SQL = """SELECT topic, page_key, page_id, url, fetched_at::TIMESTAMP AS fetched_at, html
FROM scraped_pages WHERE http_status = 200 AND html IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, page_key ORDER BY fetched_at DESC, page_id DESC) = 1"""
