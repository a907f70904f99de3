"""Near-duplicate detection using MinHash LSH over word shingles.

1. Compute a MinHash signature for each document and split it into bands. Documents with identical shingle sets are
   linked immediately, and only the one with the lowest id continues.
2. Convert each LSH bucket to a *star* graph, with an edge from its lowest id, the hub, to every other member. This
   gives n candidate edges for n documents, and buckets with the same hub are merged.
3. Verify each star in one task using the full shingle sets. Members that do not match the hub become hubs in turn,
   so a dissimilar hub cannot hide matches within a bucket.
4. Split stars too large for one task into blocks that each include the hub. If such a star still spans several
   components, compare the members outside its largest component with all the others in tiles.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.llm import arrays, minhash, shards, tiles
from jobloom.llm.texts import Words, doc_id, split_batches, text_bytes
from jobloom.operators.components import flatten
from jobloom.operators.joins import filter_by_keys, join_group_summary
from jobloom.session import configure_arrow_batch_size
from jobloom.sources.scratch import checkpoint

BLOCK_SHINGLES = 500_000

# Fixed per-member overhead in shingles, so that the block size limit also bounds the member count.
_MEMBER_WEIGHT = 500
_EDGES_SCHEMA = "node long, parent long"


@dataclass(frozen=True)
class SimilarityConfig:
    """When two documents are near duplicates, and how candidates are looked for.

    A pair at the threshold misses every bucket with probability ``(1 - threshold ** rows) ** bands``, which is five
    in a million by default. No pair below the threshold is ever linked.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    rows: int = 6

    def sets(self, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after lowercasing ASCII letters."""
        words = Words.of([text.lower() for text in texts.to_pylist()])
        return [
            hashes[arrays.run_start_mask(hashes)]
            for hashes in map(np.sort, words.shingles(self.shingle_words))
        ]

    def reached(self, overlap: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Return whether ``overlap / total`` meets the threshold, using exact arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (overlap * threshold.denominator >= total * threshold.numerator) & (
            total > 0
        )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches):
        for batch in split_batches(batches):
            shingle_sets = similarity.sets(batch["text"])
            keys = minhash.band_keys(shingle_sets, similarity.bands, similarity.rows)
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(hashes) for hashes in shingle_sets],
                "digest": [
                    hashlib.sha256(hashes).digest()[:16] for hashes in shingle_sets
                ],
                "buckets": pa.ListArray.from_arrays(
                    np.arange(len(shingle_sets) + 1) * similarity.bands, keys.ravel()
                ),
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, digest binary, buckets array<long>",
    )


def _build_candidate_stars(unique_sketches: DataFrame) -> DataFrame:
    """Return the members of each ``hub``'s star, including the hub, with the ``weight`` used to size tasks."""
    weight = (F.col("n_shingles") + _MEMBER_WEIGHT).alias("weight")
    banded = unique_sketches.select(
        "doc_id", weight, F.explode("buckets").alias("bucket")
    )
    hubs = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("hub"), F.count("*").alias("members")
    )
    return (
        join_group_summary(banded, hubs.filter("members > 1"), "bucket")
        .select("hub", "doc_id", "weight")
        .distinct()
    )


def _verify_candidates(members: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return edges that give the same components as an all-pairs comparison, with fewer edges than members.

    Each hub is compared with the members of other components and then removed, until the remaining members share
    one component. Hubs come from the smallest component, so a large component never compares its own members.
    """
    shingle_sets = similarity.sets(members["text"])
    component_ids = members["component"].to_numpy().copy()
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    shingle_ids = arrays.factorize(np.concatenate(shingle_sets))[1]
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    num_shared = np.bincount(
        arrays.segment_ids(sizes)[is_shared], minlength=len(shingle_sets)
    )
    in_hub = np.zeros(len(shingle_ids), bool)
    shingle_ids = shingle_ids[is_shared]
    offsets = arrays.bounds(num_shared)

    edges = []
    pending = np.flatnonzero(similarity.reached(num_shared, sizes))
    while len((components := np.unique_all(component_ids[pending])).values) > 1:
        hub = pending[components.indices[components.counts.argmin()]]
        pending = pending[pending != hub]
        candidates = pending[component_ids[pending] != component_ids[hub]]
        max_overlap = np.minimum(num_shared[candidates], num_shared[hub])
        candidates = candidates[
            similarity.reached(
                max_overlap, sizes[candidates] + sizes[hub] - max_overlap
            )
        ]

        hub_shingles = shingle_ids[offsets[hub] : offsets[hub + 1]]
        in_hub[hub_shingles] = True
        hits = in_hub[
            shingle_ids[
                arrays.concat_ranges(offsets[candidates], num_shared[candidates])
            ]
        ]
        in_hub[hub_shingles] = False
        overlap = np.add.reduceat(
            hits, arrays.bounds(num_shared[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            similarity.reached(overlap, sizes[candidates] + sizes[hub] - overlap)
        ]
        root, *merged = np.unique(component_ids[[hub, *matches]])
        component_ids[np.isin(component_ids, merged)] = root
        edges += [{"node": node, "parent": root} for node in merged]
    return pa.Table.from_pylist(
        edges, pa.schema({"node": pa.int64(), "parent": pa.int64()})
    )


def _build_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    with_texts = members.select("tile", "doc_id", "component").join(texts, "doc_id")
    return with_texts.groupBy("tile").applyInArrow(
        lambda tile: _verify_candidates(tile, similarity), _EDGES_SCHEMA
    )


def _with_component(df: DataFrame, forest: DataFrame) -> DataFrame:
    joined = df.join(forest.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("parent", "doc_id")).drop("parent")


def _filter_by_shared_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ids of texts that share enough shingles with all other texts combined to meet the threshold.

    This prunes, without pairwise comparison, the many documents that collide in buckets only through boilerplate.
    """

    def filter_shard(shard, key_statuses):
        shard = shard.sort_by("doc_id")
        shingle_sets = similarity.sets(shard["text"])
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        is_shared = (
            shards.decode_key_statuses(np.concatenate(shingle_sets), key_statuses)
            != shards.ALONE
        )
        num_shared = np.bincount(
            arrays.segment_ids(sizes)[is_shared], minlength=len(shingle_sets)
        )
        return shard.select(["doc_id"]).filter(similarity.reached(num_shared, sizes))

    corpus = shards.Shards(texts)
    key_statuses = corpus.tally(
        lambda shard: (np.concatenate(similarity.sets(shard["text"])), True)
    )
    return corpus.map(filter_shard, "doc_id long", key_statuses)


def _build_cross_block_edges(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Compare the members outside each large star's core (its largest component) with all members of that star."""
    texts = checkpoint(filter_by_keys(texts, members.select("doc_id").distinct()))
    members = checkpoint(
        members.join(
            _filter_by_shared_shingles(texts, similarity), "doc_id", "left_semi"
        )
    )
    weights = members.groupBy("hub", "component").agg(F.sum("weight").alias("weight"))
    cores = weights.groupBy("hub").agg(
        F.max(F.struct("weight", "component")).component.alias("core"),
        F.ceil(F.max("weight") / block_shingles).alias("core_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
            "stray_blocks"
        ),
    )
    members = join_group_summary(members, cores.filter("stray_blocks > 0"), "hub")
    in_core = F.col("component") == F.col("core")
    non_core_blocks = F.col("stray_blocks")
    core_block = non_core_blocks + tiles.block_id("doc_id", "core_blocks")
    block = F.when(in_core, core_block).otherwise(
        tiles.block_id("doc_id", non_core_blocks)
    )
    num_paired_blocks = F.when(in_core, non_core_blocks).otherwise(
        non_core_blocks + F.col("core_blocks")
    )
    return _build_edges(
        tiles.replicate_to_tiles(members, "hub", block, num_paired_blocks),
        texts,
        similarity,
    )


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Link documents whose shingle sets meet the Jaccard threshold, and group them into connected components.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. ``block_shingles`` only controls how much
    of a star each task processes.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the component) and
    ``kept`` (whether the row has that id).

    A text shorter than one shingle is treated as a single shingle. A null or blank text has no shingles and matches
    nothing. A row with a null id matches nothing and is kept. Rows with the same id are treated as one document,
    which can match through any of their texts. Texts are never truncated. Other columns are ignored, and empty
    input produces an empty result.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(doc_id(), text_bytes())
    sketches = checkpoint(_compute_sketches(texts, similarity))
    eligible = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    by_digest = eligible.groupBy("digest")
    dup_groups = by_digest.agg(
        F.min("doc_id").alias("parent"), F.max("doc_id").alias("last")
    ).filter("parent < last")
    exact_edges = join_group_summary(
        eligible.select("digest", F.col("doc_id").alias("node")), dup_groups, "digest"
    )
    exact_edges = exact_edges.filter("parent < node").select("node", "parent")

    sketch_aggs = [F.first(name).alias(name) for name in ("n_shingles", "buckets")]
    stars = checkpoint(
        _build_candidate_stars(
            by_digest.agg(F.min("doc_id").alias("doc_id"), *sketch_aggs)
        )
    )
    block_counts = checkpoint(
        stars.groupBy("hub").agg(
            F.ceil(F.sum("weight") / block_shingles).alias("blocks")
        )
    )
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    assigned_block = F.array(tiles.block_id("doc_id", "blocks"))
    blocks = F.when(F.col("doc_id") == F.col("hub"), all_blocks).otherwise(
        assigned_block
    )
    members = stars.join(block_counts, "hub").withColumns(
        {"block": F.explode(blocks), "component": F.col("doc_id")}
    )
    members = members.withColumn(
        "tile", tiles.tile_key("hub", F.col("block"), F.col("block"))
    )
    candidates = filter_by_keys(texts, stars.select("doc_id").distinct())
    forest = flatten(exact_edges.union(_build_edges(members, candidates, similarity)))

    large_stars = block_counts.filter("blocks > 1")
    if not large_stars.isEmpty():
        members = _with_component(stars.join(large_stars, "hub", "left_semi"), forest)
        cross_block_edges = checkpoint(
            _build_cross_block_edges(members, texts, similarity, block_shingles)
        )
        forest = (
            forest
            if cross_block_edges.isEmpty()
            else flatten(forest.union(cross_block_edges))
        )

    grouped = _with_component(sketches.select("doc_id", "n_shingles"), forest)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component"))
    return grouped.select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs`` using ``group_near_duplicates``, preserving all columns."""
    duplicate_ids = checkpoint(
        group_near_duplicates(docs, similarity).filter("NOT kept").select("doc_id")
    )
    return filter_by_keys(docs, duplicate_ids, "left_anti")
