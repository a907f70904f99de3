"""Per-group ranks and running totals that avoid sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.sources.scratch import checkpoint


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle, so each task emits at most ``limit`` rows per group.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= limit
    )


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
    total: str | None = None,
) -> DataFrame:
    """Add the per-group cumulative sum of ``value`` and, if ``total`` names a column, the group total.

    Rows are range-partitioned roughly evenly, so a large group spans many partitions. Each partition computes a
    local sum and adds the group's offset from other partitions. Only a partition's first and last groups can cross
    its boundaries, limiting the broadcast to two rows per partition. ``order_by`` must be unique within a group.
    """
    range_df = df.repartitionByRange(*group_cols, *order_by)
    tagged_df = checkpoint(
        range_df.withColumns(
            {"_group": F.struct(*group_cols), "_slice": F.spark_partition_id()}
        )
    )

    group_window = Window.partitionBy("_group")
    offsets = (
        tagged_df.groupBy("_group", "_slice")
        .agg(F.sum(value).alias("_own"))
        .withColumns(
            {
                "_earlier": F.sum("_own").over(group_window.orderBy("_slice"))
                - F.col("_own"),
                "_others": F.sum("_own").over(group_window) - F.col("_own"),
                "_slices": F.count("*").over(group_window),
            }
        )
        .filter(F.col("_slices") > 1)
    )

    local_window = Window.partitionBy("_slice", "_group")
    running_window = local_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = [
        (F.sum(value).over(running_window) + F.zeroifnull("_earlier")).alias(output_col)
    ]
    if total:
        sums.append(
            (F.sum(value).over(local_window) + F.zeroifnull("_others")).alias(total)
        )
    return tagged_df.join(F.broadcast(offsets), ["_group", "_slice"], "left").select(
        *df.columns, *sums
    )


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, scaling to groups of any size."""
    return running_total(df, group_cols, order_by, F.lit(1), output_col)
