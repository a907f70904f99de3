"""Merge-on-read tables that a stream can update without a full rewrite for each micro-batch."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from jobloom.sources.snapshots import Snapshots, Version

# Compact a layer once its weight (input row count) is at most this multiple of the newer layers' total weight.
GROWTH_FACTOR = 4


class LayeredTable:
    """A merge-on-read table that combines all batches with ``merge_fn``, which must be associative.

    Each batch publishes one version containing a new layer and the names of the older layers it depends on. Older
    layers of similar size are compacted into the new one, so a small batch does not rewrite a large table, and
    both the layer count and write amplification grow only logarithmically with table size.
    """

    def __init__(
        self,
        snapshots: Snapshots,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._snapshots = snapshots
        self._fold = merge_fn

    def layers(self) -> list[Version]:
        """Return the layers of the current version, oldest first."""
        latest = self._snapshots.latest()
        if latest is None:
            return []
        dependencies = [
            self._snapshots.open(name) for name in latest.notes["depends_on"]
        ]
        if not all(dependencies):
            raise OSError(f"A layer that {latest.folder} rests on is damaged")
        return [*dependencies, latest]

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        layer_dfs = [layer.read() for layer in self.layers()]
        if not layer_dfs:
            raise FileNotFoundError(
                f"Nothing has been published in {self._snapshots.folder}"
            )
        return (
            layer_dfs[0]
            if len(layer_dfs) == 1
            else self._fold(reduce(DataFrame.unionByName, layer_dfs))
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table, skipping replays. ``df`` is evaluated twice, so cache it if it is expensive."""
        layers = self.layers()
        expected_batch_id = layers[-1].notes["batch_id"] + 1 if layers else 0
        if batch_id == expected_batch_id - 1:
            return
        if batch_id != expected_batch_id:
            raise RuntimeError(
                f"{self._snapshots.folder} expects batch {expected_batch_id}, not {batch_id}"
            )
        weight = max(df.count(), 1)
        while layers and layers[-1].notes["weight"] <= GROWTH_FACTOR * weight:
            layer_to_compact = layers.pop()
            df = layer_to_compact.read().unionByName(df)
            weight += layer_to_compact.notes["weight"]
        dependencies = [layer.folder.name for layer in layers]
        self._snapshots.publish(
            self._fold(df), batch_id=batch_id, weight=weight, depends_on=dependencies
        )
