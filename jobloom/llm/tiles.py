"""Pairwise comparison within groups that may be too large for a single task.

Each group is hash-partitioned into *blocks*, and each pair of blocks forms a *tile* processed by its own task.
Pairs are compared only within tiles and are never materialized as rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_id(member_col: str, num_blocks: Column | str) -> Column:
    """Return the zero-based id of the block that a member hashes to."""
    return F.pmod(F.xxhash64(member_col), num_blocks)


def tile_key(group_col: str, left_block: Column, right_block: Column) -> Column:
    """Build a tile's key. It must be a single column, or Spark would reuse an existing partitioning by group."""
    return F.struct(
        group_col,
        F.least(left_block, right_block).alias("low"),
        F.greatest(left_block, right_block).alias("high"),
    )


def replicate_to_tiles(
    df: DataFrame, group_col: str, block: Column, num_paired_blocks: Column
) -> DataFrame:
    """Replicate each row to every ``tile`` that pairs its ``block`` with one of the first ``num_paired_blocks`` blocks."""
    replicated = df.withColumn("block", block).withColumn(
        "tile", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1))
    )
    return replicated.withColumn(
        "tile", tile_key(group_col, F.col("block"), F.col("tile"))
    ).drop(group_col)
