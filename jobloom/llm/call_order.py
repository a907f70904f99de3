"""Topologically sort tool calls using only joins, so that no conversation has to fit in a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.operators.joins import join_group_summary
from jobloom.sources.scratch import checkpoint

_CALL_KEY = ["chat", "call_id"]


def _extend_longest_paths(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend each call's longest known path via its dependencies and via the path's endpoint (pointer jumping)."""
    self_loops = state.select(
        *_CALL_KEY, F.col("call_id").alias("via"), F.lit(0).alias("steps")
    )
    jumps = state.filter("level > 1").select(*_CALL_KEY, "farthest", "level")
    hops = self_loops.union(jumps).union(edges.select(*_CALL_KEY, "needs", F.lit(1)))
    joined = hops.join(state.withColumnRenamed("call_id", "via"), ["chat", "via"])
    path = F.struct(
        F.least(F.col("steps") + F.col("level"), "too_long").alias("level"), "farthest"
    )
    longest = joined.groupBy(_CALL_KEY).agg(
        F.max(path).alias("chain"), *(F.max(c).alias(c) for c in ("ready", "too_long"))
    )
    return longest.select(*_CALL_KEY, "chain.*", "ready", "too_long")


def order_calls(calls: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute sort keys for ``calls`` (``chat``, ``call_id``, ``turn``) from the ``needs`` dependencies in ``edges``.

    For each call in a chat with edges, returns ``level`` (the length of its longest dependency path), ``ready``
    (the latest turn among the call and its transitive dependencies) and ``circular`` (whether it is in a cycle or
    depends on one). Sorting by ``ready`` and ``level`` gives a topological order. The known path length doubles on
    each iteration, and a path with more edges than its chat has must contain a cycle.
    """
    path_limits = edges.groupBy("chat").agg((F.count("*") + 1).alias("too_long"))
    initial_cols = [
        F.lit(0).cast("long").alias("level"),
        F.col("call_id").alias("farthest"),
        F.col("turn").alias("ready"),
    ]
    state = checkpoint(
        join_group_summary(calls, path_limits, "chat").select(
            *_CALL_KEY, *initial_cols, "too_long"
        )
    )
    prev_totals = None
    while (
        totals := state.agg(
            F.sum("level"), F.sum(F.col("ready").cast("decimal(38)"))
        ).first()
    ) != prev_totals:
        state = checkpoint(_extend_longest_paths(state, edges))
        prev_totals = totals
    return state.select(
        *_CALL_KEY,
        "level",
        "ready",
        (F.col("level") == F.col("too_long")).alias("circular"),
    )
