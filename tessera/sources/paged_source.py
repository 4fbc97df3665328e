"""A paged JSON service as a Spark data source: ``spark.read.format("paged_json")``.

The service is reached through ``fetch(limit, offset) -> str``, one JSON array of records per page. Planning
looks for the last page with a few requests, doubling the distance and then halving it. Every page is part
of one partition, so Spark fetches them in parallel, and fetches only those of a lost task again.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tessera._shipping import ship_by_value

ship_by_value(__name__)

#: Records per page, and pages read by one task.
PAGE_SIZE, PAGES_PER_TASK = 50_000, 4


class Pages(InputPartition):
    """Pages from ``first`` up to ``end``, which isn't included."""

    def __init__(self, first: int, end: int):
        self.first, self.end = first, end


def count_pages(is_full: Callable[[int], bool]) -> int:
    """Pages up to the first that isn't full, in about twice as many looks as the number has binary digits."""
    low, high = -1, 0
    while is_full(high):
        low, high = high, 2 * high + 1
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if is_full(middle) else (low, middle)
    return high + 1


class PagedReader(DataSourceReader):
    def __init__(self, fetch: Callable[[int, int], str], schema: StructType, page_size: int, pages_per_task: int):
        self.fetch, self.schema, self.page_size, self.pages_per_task = fetch, schema, page_size, pages_per_task

    def records(self, page: int) -> list[dict]:
        found = json.loads(self.fetch(self.page_size, page * self.page_size))
        if not isinstance(found, list):
            raise ValueError(f"page {page} is not a JSON array")
        return found

    def partitions(self) -> list[InputPartition]:
        pages = count_pages(lambda page: len(self.records(page)) >= self.page_size)
        return [Pages(first, min(first + self.pages_per_task, pages)) for first in range(0, pages, self.pages_per_task)]

    def read(self, partition: Pages) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        for page in range(partition.first, partition.end):
            rows = [{**record, "page_no": page, "record_no": n} for n, record in enumerate(self.records(page))]
            yield pa.RecordBatch.from_pylist(rows, schema)


def register_paged_json(spark: SparkSession, fetch: Callable[[int, int], str]) -> None:
    """Make ``spark.read.format("paged_json")`` read from ``fetch``.

    Options are ``pageSize`` and ``pagesPerTask``. The reader's schema names the fields of a record, after
    ``page_no`` and ``record_no``. A page that isn't a JSON array fails the read.
    """
    class PagedJson(DataSource):
        @classmethod
        def name(cls) -> str:
            return "paged_json"

        def reader(self, schema: StructType) -> DataSourceReader:
            number = lambda option, default: int(self.options.get(option, default))
            return PagedReader(fetch, schema, number("pageSize", PAGE_SIZE), number("pagesPerTask", PAGES_PER_TASK))

    spark.dataSource.register(PagedJson)


def read_paged_json(spark: SparkSession, fetch: Callable[[int, int], str], schema: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """All records of the service with their page and place in it."""
    register_paged_json(spark, fetch)
    return spark.read.format("paged_json").schema(f"page_no long, record_no int, {schema}").option("pageSize", page_size).load()
