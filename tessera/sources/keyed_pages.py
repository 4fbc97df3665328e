"""Fetch one document per key, skipping keys already landed, and append what was fetched.

The key table ``(topic, page_key, url)`` is compared with the landing table by a left-anti join,
so only keys without a successful landed copy are requested. Requests run on the executors
(``mapInArrow`` over the keys still to fetch, spread over ``tasks`` partitions), each through
``fetch(url) -> (http_status, body)``; every attempt, failed or not, is appended to the landing
table as a committed batch folder. A key whose fetch failed is requested again on the next run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera._shipping import ship_by_value
from tessera.sources.landing import COMMIT_MARKER, committed_folders

ship_by_value(__name__)

LANDED_SCHEMA = ("topic string, page_key string, url string, fetched_at timestamp, http_status int, "
                 "html string")


def _committed_batches(spark: SparkSession, landing: str) -> list[str]:
    return committed_folders(spark, f"{landing}/batch-*/{COMMIT_MARKER}")


def read_landed(spark: SparkSession, landing: str) -> DataFrame:
    """Every committed fetch attempt in the landing folder."""
    batches = _committed_batches(spark, landing)
    if not batches:
        return spark.createDataFrame([], LANDED_SCHEMA)
    return spark.read.schema(LANDED_SCHEMA).parquet(*batches)


def _fetcher(fetch: Callable[[str], tuple[int, str | None]]):
    def run(batches):
        from datetime import datetime, timezone

        import pyarrow as pa
        schema = pa.schema([("topic", pa.string()), ("page_key", pa.string()), ("url", pa.string()),
                            ("fetched_at", pa.timestamp("us", tz="UTC")), ("http_status", pa.int32()),
                            ("html", pa.string())])
        for batch in batches:
            cols = batch.to_pydict()
            out = {name: [] for name in schema.names}
            for topic, key, url in zip(cols["topic"], cols["page_key"], cols["url"]):
                try:
                    status, body = fetch(url)
                except OSError:
                    status, body = 599, None
                out["topic"].append(topic)
                out["page_key"].append(key)
                out["url"].append(url)
                out["fetched_at"].append(datetime.now(timezone.utc))
                out["http_status"].append(int(status))
                out["html"].append(body)
            yield pa.RecordBatch.from_pydict(out, schema=schema)
    return run


def keys_to_fetch(keys: DataFrame, landed: DataFrame) -> DataFrame:
    """Distinct keys with no successful landed copy; of several addresses the first in text order counts."""
    done = landed.where((F.col("http_status") == 200) & F.col("html").isNotNull()).select("topic", "page_key")
    wanted = keys.groupBy("topic", "page_key").agg(F.min("url").alias("url"))
    return wanted.join(done, ["topic", "page_key"], "left_anti")


def fetch_keyed_pages(keys: DataFrame, fetch: Callable[[str], tuple[int, str | None]], landing: str,
                      tasks: int = 64) -> DataFrame:
    """Fetch the keys not yet landed, append the attempts, and return the whole landing table."""
    spark = keys.sparkSession
    todo = keys_to_fetch(keys, read_landed(spark, landing))
    fetched = todo.repartition(tasks, "topic", "page_key").mapInArrow(_fetcher(fetch), LANDED_SCHEMA)
    fetched.write.mode("errorifexists").parquet(f"{landing}/batch-{uuid.uuid4().hex}")
    return read_landed(spark, landing)
