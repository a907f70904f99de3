"""Hot key detection and salting for skewed groups."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A group is hot if it has at least HOT_GROUP_ROWS rows. Only the largest MAX_HOT_GROUPS are treated as hot, to
# bound the broadcast size; any group excluded by this cap holds at most 1 / MAX_HOT_GROUPS of all rows.
HOT_GROUP_ROWS = 5_000
MAX_HOT_GROUPS = 50_000


def mark_hot_groups(
    df: DataFrame,
    group: str,
    *aggregates: Column,
    counted: DataFrame | None = None,
    hot_rows: int | None = None,
) -> DataFrame:
    """Add an ``is_hot`` flag and, for rows in hot groups, the given group aggregates.

    Pass ``counted`` to compute group sizes from a DataFrame that is cheaper to evaluate than ``df``.
    """
    hot_groups = (
        (df if counted is None else counted)
        .groupBy(group)
        .agg(F.count("*").alias("_rows"), *aggregates)
        .filter(F.col("_rows") >= (hot_rows or HOT_GROUP_ROWS))
        .orderBy(F.desc("_rows"), group)
        .limit(MAX_HOT_GROUPS)
    )
    joined_df = df.join(F.broadcast(hot_groups), group, "left")
    return joined_df.withColumn("is_hot", F.col("_rows").isNotNull()).drop("_rows")


def with_group_aggregate(
    df: DataFrame,
    group: str,
    member: str,
    agg_func: Callable[[str], Column],
    name: str,
    hot_rows: int | None = None,
) -> DataFrame:
    """Add the aggregate of ``member`` over each row's ``group``; ``member`` should be unique within a group.

    A plain window would send a hot group to one task, so hot groups are pre-aggregated with a map-side combine and
    the results are broadcast. Their rows are then salted with ``member``; only other groups use the window result.
    """
    is_hot = F.col("is_hot")
    salted_window = Window.partitionBy(group, F.when(is_hot, F.col(member)))
    value = F.when(is_hot, F.col("_known")).otherwise(
        agg_func(member).over(salted_window)
    )
    flagged_df = mark_hot_groups(
        df, group, agg_func(member).alias("_known"), hot_rows=hot_rows
    )
    return flagged_df.select(*df.columns, value.alias(name))
