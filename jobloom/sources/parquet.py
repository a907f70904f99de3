"""Read Parquet tables whose schema is not known in advance and may contain duplicate column names."""

from urllib.parse import quote

import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from jobloom.sources.files import Location


def read_parquet(location: Location) -> DataFrame:
    """Read a Parquet table, keeping the first of any columns with duplicate names (case-insensitive)."""
    try:
        return location.spark.read.parquet(location.path)
    except AnalysisException as error:
        if error.getCondition() != "COLUMN_ALREADY_EXISTS":
            raise
        return _read_by_position(location)


def _read_by_position(location: Location) -> DataFrame:
    """Read columns by position with Arrow, one row group per task, because Spark only resolves columns by name."""
    files = sorted(location.data_files(), key=str)
    row_groups = [
        (file.uri(), row_group)
        for file in files
        for row_group in range(file.row_groups() or 1)
    ]

    def open_file(uri):
        fs, path = FileSystem.from_uri(
            quote(uri.replace("s3a://", "s3://"), safe="/:@")
        )
        return pq.ParquetFile(path, filesystem=fs)

    def get_first_indices(names):
        return {name.lower(): index for index, name in reversed(list(enumerate(names)))}

    with open_file(files[0].uri()) as file:
        file_schema = file.schema_arrow
    schema = from_arrow_schema(
        file_schema.empty_table()
        .select(sorted(get_first_indices(file_schema.names).values()))
        .schema
    )
    arrow_schema = to_arrow_schema(schema)

    def read_row_groups(id_batches):
        for uri, row_group in (
            row_groups[index]
            for batch in id_batches
            for index in batch["id"].to_pylist()
        ):
            with open_file(uri) as file:
                column_indices = get_first_indices(file.schema_arrow.names)
                for record_batch in (
                    file.iter_batches(10_000, [row_group])
                    if file.num_row_groups
                    else ()
                ):
                    projected = record_batch.select(
                        [column_indices[name.lower()] for name in arrow_schema.names]
                    )
                    yield projected.rename_columns(arrow_schema.names).cast(
                        arrow_schema, safe=False
                    )

    return location.spark.range(
        len(row_groups), numPartitions=len(row_groups)
    ).mapInArrow(read_row_groups, schema)
