"""Read input tables stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, Row, SparkSession

from jobloom.operators.columns import conform_to_schema, require_columns
from jobloom.operators.sightings import current_postings
from jobloom.portals import PORTALS, Portal
from jobloom.schema import SCHEMAS
from jobloom.sources.files import Location
from jobloom.sources.splits import repartition_if_needed

# Lookup tables are embedded in the query plan, so their size is checked when they are collected.
MAX_LOOKUP_ROWS = 20_000

# Spark, Parquet and Hadoop error messages that indicate a corrupt file. Storage connectivity errors match none
# of these, so an outage never causes a valid table to be quarantined.
_CORRUPTION_MARKERS = (
    "CANNOT_READ_FILE_FOOTER",
    "UNABLE_TO_INFER_SCHEMA",
    "is not a Parquet file",
    "ParquetDecodingException",
    "can not read class org.apache.parquet",
    "FAILED_TO_UNCOMPRESS",
    "ChecksumException",
)


def table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Return the location of the named input table."""
    return Location(spark, data_dir) / f"{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, heavy: bool = False
) -> DataFrame:
    """Read a table with its declared schema. Set ``heavy`` to allow repartitioning for expensive per-row work."""
    location = table_location(spark, data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(location.path)
    return repartition_if_needed(df, location) if heavy else df


def read_feed(spark: SparkSession, data_dir: str, heavy: bool = False) -> DataFrame:
    """Read the posting feed, which has one row for each time a posting was scraped."""
    return read_table(spark, data_dir, "posting_feed", heavy)


def read_current_postings(
    spark: SparkSession, data_dir: str, heavy: bool = False
) -> DataFrame:
    """Read the latest feed row per posting. Set ``heavy`` to allow repartitioning for expensive per-row work."""
    postings_df = current_postings(read_feed(spark, data_dir))
    return (
        repartition_if_needed(
            postings_df, table_location(spark, data_dir, "posting_feed"), "feed_id"
        )
        if heavy
        else postings_df
    )


def read_delivered_feed(
    spark: SparkSession, data_dir: str, portals: tuple[Portal, ...] = PORTALS
) -> DataFrame:
    """Read the feed for ingestion, keeping undeclared columns and raising if a key column is missing."""
    location = table_location(spark, data_dir, "posting_feed")
    feed_df = spark.read.parquet(location.path)
    require_columns(
        feed_df, ["feed_id", "portal", *(portal.key for portal in portals)], "The feed"
    )
    return conform_to_schema(
        repartition_if_needed(feed_df, location), SCHEMAS["posting_feed"]
    )


def collect_lookup_rows(lookup_df: DataFrame, order_by: str) -> list[Row]:
    """Collect a manually maintained lookup table sorted by ``order_by``, raising if it exceeds ``MAX_LOOKUP_ROWS``."""
    rows = lookup_df.orderBy(order_by).limit(MAX_LOOKUP_ROWS + 1).collect()
    if len(rows) > MAX_LOOKUP_ROWS:
        raise ValueError(
            f"The lookup table keyed by {order_by} has more than {MAX_LOOKUP_ROWS} rows"
        )
    return rows


def is_corruption_error(error: Exception) -> bool:
    """Return whether the error was caused by a corrupt input file."""
    message = str(error)
    return any(marker in message for marker in _CORRUPTION_MARKERS)


def summarize_error(error: Exception) -> str:
    """Return the error message without the Java stack trace."""
    return str(error).split("\n\tat ")[0]


def verify_readable(df: DataFrame) -> None:
    """Force a full scan to detect corruption that the file footers do not reveal."""
    df.write.format("noop").mode("overwrite").save()
