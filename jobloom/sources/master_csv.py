"""CSV dialect options for the master table, and readers that isolate malformed records."""

import csv
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.operators.columns import ensure_columns, evaluate_once
from jobloom.schema import MASTER_CSV_COLUMNS, string_fields
from jobloom.sources.csv_records import (
    QUOTED_FIELD,
    STRICT_FIELD,
    split_records,
    first_line,
)
from jobloom.sources.files import Location
from jobloom.sources.tables import read_table

ISO_INSTANTS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
RFC_4180 = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_FILES = {"header": "true", "multiLine": "true", **RFC_4180, **ISO_INSTANTS}

# Record types stored in the ``shape`` column.
HEADER = "header"
MALFORMED = "malformed"
DATA = "data"

# When records are already split, a quote inside an unquoted field is safe to accept.
_TOLERANT_FIELD = rf'(?:{QUOTED_FIELD}|(?!")[^,]*+)'


def parse_records(
    df: DataFrame, field_names: Sequence[str] = MASTER_CSV_COLUMNS, strict: bool = False
) -> DataFrame:
    """Classify each ``record`` in ``shape`` (header, malformed or data) and parse data records into raw strings.

    Spark's parser accepts unclosed quotes, so records are validated first. For duplicate field names, keep the first.
    """
    record = F.col("record")
    field_pattern = STRICT_FIELD if strict else _TOLERANT_FIELD
    is_header = record.rlike(rf'\A("?){re.escape(field_names[0])}\1(?:,|\z)')
    is_data = record.rlike(
        rf"\A{field_pattern}(?:,{field_pattern}){{{len(field_names) - 1}}}\z"
    )
    record_type = F.when(is_header, HEADER).when(is_data, DATA).otherwise(MALFORMED)
    default_names = [f"_c{index}" for index in range(len(field_names))]
    fields = F.from_csv(
        F.when(F.col("shape") == DATA, record), string_fields(*default_names), RFC_4180
    )
    columns = {name: F.col(name) for name in (*df.columns, "shape")}
    for name, default_name in zip(field_names, default_names):
        columns.setdefault(
            name.lower() or default_name,
            F.col("fields")[default_name].alias(name or default_name),
        )
    return evaluate_once(
        evaluate_once(df, "shape", record_type), "fields", fields
    ).select(*columns.values())


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file or directory, or an empty list if the first line is empty or missing."""
    return next(csv.reader([first_line(Location(spark, path))]))


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory of part files with ``parse_records``, using the header's column names.

    ``record_no`` is the record's starting line, and ``record`` holds the raw text of malformed records only. An
    unclosed quote invalidates only one line, quoted line breaks are preserved, and large files are read in parallel.
    """
    field_names = read_header(spark, path) or MASTER_CSV_COLUMNS
    records_df = parse_records(
        split_records(spark, path, len(field_names)), field_names, strict=True
    )
    return records_df.withColumn(
        "record", F.when(F.col("shape") == MALFORMED, F.col("record"))
    )


def read_master_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a master CSV with columns in any order, keeping extra columns and filling missing ones with nulls."""
    return ensure_columns(read_csv_records(spark, path), MASTER_CSV_COLUMNS)


def filter_well_formed(records_df: DataFrame) -> DataFrame:
    """Drop header records, malformed records and the parser's metadata columns."""
    return records_df.filter(F.col("shape") == DATA).drop(
        "record_no", "record", "shape"
    )


def read_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the well-formed records from a table that holds one master CSV record per row."""
    return filter_well_formed(
        parse_records(read_table(spark, data_dir, "master_records", heavy=True))
    )
