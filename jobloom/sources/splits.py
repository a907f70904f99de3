"""Increase parallelism for tables that Spark cannot split.

Parquet files only split at row group boundaries, so a table with a single row group is scanned by one task.
Repartitioning requires a shuffle, so it is skipped for tables that already have enough files or row groups.
"""

import math
from itertools import islice

from pyspark.sql import Column, DataFrame

from jobloom.sources.files import Location

# Only read Parquet footers for tables with at most this many files.
FEW_FILES_THRESHOLD = 4

# Spark's minimum file split size, and the minimum compressed size that justifies a separate task.
MIN_SPLIT_BYTES = 4 << 20
MIN_TASK_BYTES = 64 << 10


def repartition_if_needed(
    df: DataFrame, location: Location, unique_key: Column | str | None = None
) -> DataFrame:
    """Repartition a DataFrame read from ``location`` if that more than doubles its parallelism.

    Rows are hash-partitioned by ``unique_key``, which defaults to the row index within the file. Both avoid skew
    and are deterministic across task retries.
    """
    sizes = dict(islice(location.file_sizes(), FEW_FILES_THRESHOLD + 1))
    if len(sizes) > FEW_FILES_THRESHOLD:
        return df
    scan_tasks = sum(
        min((location / name).row_groups(), math.ceil(sizes[name] / MIN_SPLIT_BYTES))
        for name in sizes
    )
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        sum(sizes.values()) // MIN_TASK_BYTES,
    )
    if num_partitions <= 2 * scan_tasks:
        return df
    return df.repartition(
        num_partitions,
        df.metadataColumn("_metadata").row_index if unique_key is None else unique_key,
    )
