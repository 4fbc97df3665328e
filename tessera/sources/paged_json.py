"""Paged JSON services read by limit and offset, landed once as one table.

The service is reached through ``fetch(limit, offset) -> str``, which returns one page body: a JSON
array of records. Pages are requested in waves: a wave is ``spark.range`` over page numbers, spread
over tasks (``mapInArrow``), so requests run in parallel on the executors and page bodies never
pass through the driver. A wave asks for as many pages as all waves before it, so even a long
export takes few waves. Each wave is parsed with ``from_json`` and landed in its own folder with a
commit marker; only the record count of each page comes back to the driver, to find the first short
page, after which no further wave is requested and later pages are ignored. A stopped run resumes
after its last committed wave and never lands a page twice.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tessera._shipping import ship_by_value
from tessera.sources.landing import committed_attempts, land_once

ship_by_value(__name__)

# Records per page, as the export service serves them.
DEFAULT_PAGE_SIZE = 50_000
# Pages requested in the first wave.
DEFAULT_WAVE = 16
# Tasks of a wave for each task that can run at once.
TASKS_PER_SLOT = 4


def _page_bodies(fetch: Callable[[int, int], str], page_size: int):
    def run(batches):
        import pyarrow as pa
        for batch in batches:
            for page in batch.column("page_no").to_pylist():
                yield pa.RecordBatch.from_pydict({"page_no": [page], "body": [fetch(page_size, page * page_size)]},
                                                 schema=pa.schema([("page_no", pa.int64()), ("body", pa.string())]))
    return run


def fetch_wave(spark: SparkSession, fetch: Callable[[int, int], str], schema: StructType | str,
               first_page: int, pages: int, page_size: int) -> DataFrame:
    """Pages ``first_page .. first_page + pages - 1`` as rows (page_no, records, n)."""
    tasks = min(pages, TASKS_PER_SLOT * spark.sparkContext.defaultParallelism)
    numbers = spark.range(first_page, first_page + pages, numPartitions=tasks).select(
        F.col("id").alias("page_no"))
    bodies = numbers.mapInArrow(_page_bodies(fetch, page_size), "page_no long, body string")
    record_type = ArrayType(StructType.fromDDL(schema) if isinstance(schema, str) else schema)
    # An unreadable page must not pass for a short one, which would end the export early.
    body = F.trim(F.regexp_replace(F.coalesce("body", F.lit("")), r"\s+$|^\s+", ""))
    whole = F.when(body.startswith("[") & body.endswith("]"), body).otherwise(F.raise_error(F.concat(
        F.lit("page "), F.col("page_no").cast("string"), F.lit(" is not a JSON array: "), F.substring(body, 1, 200))))
    parsed = bodies.select("page_no", F.from_json(whole, record_type, {"mode": "FAILFAST"}).alias("records"))
    return parsed.select("page_no", "records", F.coalesce(F.size("records"), F.lit(0)).alias("n"))


def scan_paged_json(spark: SparkSession, fetch: Callable[[int, int], str], schema: StructType | str,
                    landing: str, page_size: int = DEFAULT_PAGE_SIZE, wave: int = DEFAULT_WAVE) -> DataFrame:
    """Read pages until the first short one and return the union of their records, in page order.

    ``landing`` is a folder in shared storage; each wave is committed below it as
    ``wave-<n>/attempt-<id>`` and reused by any later run with the same folder. A reply that is not
    a complete JSON array fails the run; a rerun goes on from the last committed wave.
    """
    last_page, first_page = None, 0
    waves = []
    for k in count():
        folder = f"{landing}/wave-{k:06d}"
        landed, _ = land_once(fetch_wave(spark, fetch, schema, first_page, max(first_page, wave), page_size), folder)
        waves.append(committed_attempts(spark, folder)[0])
        last_page, end = landed.agg(F.min(F.when(F.col("n") < page_size, F.col("page_no"))), F.max("page_no")).first()
        if last_page is not None:
            break
        first_page = end + 1  # as landed, since an earlier run may have asked for other numbers of pages
    pages = spark.read.parquet(*waves).where(F.col("page_no") <= last_page)
    return pages.select("page_no", F.posexplode("records").alias("record_no", "r")).select(
        "page_no", "record_no", "r.*")
