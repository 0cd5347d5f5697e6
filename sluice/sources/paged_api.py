"""Pages of an attendance API as a Spark source: one partition for each school, whose pages are asked for in order.

How a page is fetched is up to the caller. Paging ends by the rules of `sluice.operators.pages`, so reading pages from here or
from a table that has captured them gives the same records.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from sluice.operators.pages import PAGE_SIZE, RECORDS_KEY

PAGES = "school_id long, page_no int, status_code int, body string"
#: Gets a school and a page number from 1, and returns the status code and the body.
Fetch = Callable[[int, int], tuple[int, str | None]]


def is_last(body: str | None, page_no: int, page_size: int = PAGE_SIZE) -> bool:
    """Whether no page follows: an empty, short or unreadable one, the last by the declared count, or one without paging info."""
    try:
        page = json.loads(body or "")
    except ValueError:
        return True
    if isinstance(page, list):
        return len(page) < page_size
    records, paging = (page.get(RECORDS_KEY), page.get("pagingInfo")) if isinstance(page, dict) else (None, None)
    if not isinstance(records, list) or not records or paging is None:
        return True
    declared = next((n for k in ("pageCount", "totalPages") if isinstance(paging, dict) and isinstance(n := paging.get(k), int)), None)
    return declared is not None and page_no >= declared


class _Reader(DataSourceReader):
    def __init__(self, schools: list[int], fetch: Fetch, tries: int, pause: float) -> None:
        self.schools, self.fetch, self.tries, self.pause = schools, fetch, tries, pause

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(school) for school in self.schools]

    def _page(self, school: int, page_no: int) -> tuple[int, str | None]:
        """The answer to one request, which is repeated while it fails in a way that may pass."""
        for attempt in range(self.tries):
            if attempt:
                time.sleep(self.pause * 2 ** (attempt - 1))
            try:
                status, body = self.fetch(school, page_no)
            except OSError:
                if attempt + 1 == self.tries:
                    raise
                continue
            if status not in (401, 429) and status < 500:
                break
        return status, body

    def read(self, partition: InputPartition | None) -> Iterator[tuple]:
        if partition is None:  # Spark reads one even where there are no schools
            return
        school, page_no, last = partition.value, 0, False
        while not last:
            page_no += 1
            status, body = self._page(school, page_no)
            last = status != 200 or is_last(body, page_no)
            yield school, page_no, status, body


def api_pages(spark: SparkSession, schools: list[int], fetch: Fetch, tries: int = 3, pause: float = 1.0) -> DataFrame:
    """PAGES of all schools, up to the last page of each or the first that isn't answered with 200.

    Refused, throttled and failed requests (401, 429, 5xx, connection errors) are made `tries` times at most, with
    growing pauses. After that, the status is in the table, and a connection error fails the task, which Spark repeats. Every
    read of the result asks the API again, so write it first.
    """

    class Pages(DataSource):
        @classmethod
        def name(cls) -> str:
            return "attendance_api"

        def schema(self) -> str:
            return PAGES

        def reader(self, schema: object) -> DataSourceReader:
            return _Reader(schools, fetch, tries, pause)

    spark.dataSource.register(Pages)
    return spark.read.format("attendance_api").load()
