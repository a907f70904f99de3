"""Streaming validation and parsing of fetched pages."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobloom.functions.text import trim
from jobloom.pages.headers import HEADER_PICKS, with_headers
from jobloom.pages.screening import OK, failed_pages, with_page_status
from jobloom.session import run_concurrently
from jobloom.sources.scratch import cached
from jobloom.sources.warehouse import Warehouse
from jobloom.streaming.inbox import DEFAULT_INTERVAL, Interval, start_stream
from jobloom.streaming.layers import LayeredTable

# fetched_at and page_id come first so that max() over the struct selects the latest parse result.
_PARSE_RESULT_COLUMNS = ("fetched_at", "page_id", "job_id", "title", "company")


def _merge_fetch_summaries(fetches: DataFrame) -> DataFrame:
    count_aggs = [F.sum(name).alias(name) for name in ("fetches", "failed_fetches")]
    summary_df = fetches.groupBy("portal", "url").agg(
        *count_aggs, F.max(F.struct(*_PARSE_RESULT_COLUMNS)).alias("reading")
    )
    return summary_df.select("*", "reading.*").drop("reading")


def fetch_summary_table(warehouse: Warehouse) -> LayeredTable:
    """Return the table of fetch counts, failure counts and latest valid page headers per portal and URL."""
    return LayeredTable(warehouse.table("live/page_readings"), _merge_fetch_summaries)


def failed_page_log(warehouse: Warehouse) -> LayeredTable:
    """Return the quarantine table of streamed pages that failed validation, with the failure reason."""
    return LayeredTable(warehouse.table("quarantine/streamed_pages"))


def read_arriving_pages(
    warehouse: Warehouse, pages: DataFrame, interval: Interval = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Start a stream that updates ``fetch_summary_table`` and ``failed_page_log``.

    A failed fetch never overwrites a valid parse result.
    """
    is_ok = F.col("status") == OK

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df, eager=True):
            fetches = batch_df.select(
                "portal",
                trim("url").alias("url"),
                F.lit(1).cast("bigint").alias("fetches"),
                (~is_ok).cast("bigint").alias("failed_fetches"),
                *(
                    F.when(is_ok, F.col(name)).alias(name)
                    for name in _PARSE_RESULT_COLUMNS
                ),
            )
            write_tasks = [
                partial(fetch_summary_table(warehouse).add, fetches, batch_id),
                partial(
                    failed_page_log(warehouse).add, failed_pages(batch_df), batch_id
                ),
            ]
            run_concurrently(warehouse.spark, write_tasks)

    supported_df = pages.filter(F.col("portal").isin(*HEADER_PICKS))
    return start_stream(
        with_headers(with_page_status(supported_df, HEADER_PICKS)),
        warehouse,
        "pages",
        write_batch,
        interval,
    )
