"""Split CSV text into records in parallel, so that a malformed line does not affect other records.

Spark cannot split a file with multiline fields, and an unclosed quote consumes the rest of the file. This module
reads plain text lines instead. Under RFC 4180, a multiline record runs from a line with an odd number of quotes
to the next such line. A running count of those lines divides the text into segments (the ``stretch`` column), and
per-segment aggregates determine whether a segment and the next line form a record. The result matches a sequential
parser that consumes whole lines when they form a well-formed record and otherwise skips one line.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobloom.operators.joins import join_group_summary
from jobloom.operators.ranking import number_rows, running_total
from jobloom.sources.files import Location
from jobloom.sources.scratch import checkpoint

_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
QUOTED_FIELD = f'"{_INSIDE_QUOTES}"'
STRICT_FIELD = f'(?:{QUOTED_FIELD}|[^,"]*+)'

_SPLIT_KEYS = ["file", "split"]


def first_line(source: Location) -> str:
    """Return the first line of a file or of a directory's first non-empty file, or an empty string if there is none."""
    names = [name for name, size in source.file_sizes() if size]
    row = (
        names
        and source.spark.read.text((source / min(names)).path)
        .filter("_metadata.file_block_start = 0")
        .first()
    )
    return row.value if row else ""


def _count_delimiters(text: Column) -> Column:
    """Count the commas that delimit fields in ``text``, or return null if its quoting is invalid."""
    is_well_formed = text.rlike(rf"\A{STRICT_FIELD}(?:,{STRICT_FIELD})*+\r?\z")
    return F.when(
        is_well_formed, F.length(F.regexp_replace(text, f'{QUOTED_FIELD}|[^,"]++', ""))
    )


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with its ``line_no``, quote parity (``odd``) and running sum of that parity (``stretch``)."""
    line = F.col("value")
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        line.alias("line"),
        (
            (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2
        ).alias("odd"),
    )
    splits_df = checkpoint(
        lines_df.groupBy(_SPLIT_KEYS).agg(
            F.count("*").alias("lines"), F.sum("odd").alias("odds")
        )
    )
    for name in ("lines", "odds"):
        splits_df = running_total(splits_df, [], _SPLIT_KEYS, F.col(name), "total")
        splits_df = splits_df.withColumn(name, F.col("total") - F.col(name)).drop(
            "total"
        )
    window = (
        Window.partitionBy(_SPLIT_KEYS)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return lines_df.join(splits_df, _SPLIT_KEYS).select(
        "line",
        "odd",
        (F.col("lines") + F.count("*").over(window)).alias("line_no"),
        (F.col("odds") + F.sum("odd").over(window)).alias("stretch"),
    )


def _complete_segments(lines_df: DataFrame, n_fields: int) -> DataFrame:
    """Return the segments that form a complete record together with the next line that has an odd quote count."""
    line = F.col("line")
    segment = F.col("stretch")
    is_odd = F.col("odd") == 1
    quote = F.lit('"')
    opening = F.struct(segment, F.concat(line, quote).alias("closed"))
    closing = F.struct(
        (segment - 1).alias("stretch"), F.concat(quote, line).alias("closed")
    )
    inner = F.struct(segment, F.concat(quote, line, quote).alias("closed"))
    parts_df = lines_df.select(
        "odd",
        F.inline(F.when(is_odd, F.array(opening, closing)).otherwise(F.array(inner))),
    )
    n_commas = F.sum(F.coalesce(_count_delimiters(F.col("closed")), F.lit(n_fields)))
    valid_df = (
        parts_df.groupBy("stretch")
        .agg(((F.sum("odd") == 2) & (n_commas == n_fields - 1)).alias("fits"))
        .filter("fits")
    )

    # A line that closes one record cannot open another, so keep every other segment in each consecutive run.
    runs_df = number_rows(valid_df, [], ["stretch"], "rank").select(
        "stretch", (segment - F.col("rank")).alias("chain")
    )
    runs_df = join_group_summary(
        runs_df, runs_df.groupBy("chain").agg(F.min("stretch").alias("first")), "chain"
    )
    return runs_df.filter((segment - F.col("first")) % 2 == 0).select("stretch")


def split_records(spark: SparkSession, path: str, n_fields: int) -> DataFrame:
    """Split a file, or a directory's files in name order, into ``record_no`` (starting line number) and ``record``.

    Lines are merged only if they form a record with exactly ``n_fields`` fields. Any other line is its own record.
    """
    lines_df = checkpoint(_numbered_lines(spark, path))
    # The join key separates a segment's odd-quote line from its other lines, so a record spans three consecutive keys.
    key = 2 * F.col("stretch")
    keys_df = _complete_segments(lines_df, n_fields).select(
        "stretch", F.explode(F.sequence(key - 1, key + 1)).alias("key")
    )
    tagged_df = lines_df.select(
        "line_no", "line", (key - F.col("odd")).alias("key")
    ).join(keys_df, "key", "left")

    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    merged_df = (
        tagged_df.dropna(subset="stretch")
        .groupBy("stretch")
        .agg(F.min("line_no"), F.array_join(sorted_lines.line, "\n"))
    )
    records_df = (
        tagged_df.filter("stretch IS NULL")
        .select("line_no", "line")
        .union(merged_df.drop("stretch"))
    )
    return records_df.select(
        F.col("line_no").alias("record_no"),
        F.regexp_replace("line", r"\r\z", "").alias("record"),
    )
