"""Group near-duplicate embeddings by cosine similarity.

Each distinct vector is quantised to a binary code, and each band of the code is the key of one Hamming table. The
tables store only code prefixes. Full vectors are not shuffled with the index: they are fetched only for bucket
members with similar prefixes, which are then reranked by cosine similarity. A pair is counted in the first table
where it collides, so tasks emit counts and a spanning forest rather than pairs. Identical vectors are indexed once,
and buckets too large for one task are split into tiles.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.llm import arrays, tiles
from jobloom.llm.quantiser import (
    HEAD_BYTES,
    MAX_KEY_BITS,
    MAX_TABLES,
    Quantiser,
    to_unit_vectors,
)
from jobloom.operators.components import flatten
from jobloom.operators.joins import left_join_lookup, filter_by_keys, join_group_summary
from jobloom.session import configure_arrow_batch_size
from jobloom.sources.scratch import cached, checkpoint

BUCKET_ROWS = 256


def _prepare_embeddings(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id``, ``vector`` and a 128-bit ``digest``, which is null for invalid rows that cannot be linked."""
    [(_, dtype)] = embeddings.select("embedding").dtypes
    vec_id = F.col("vec_id").cast("long")
    vector = F.col("embedding").cast(
        dtype if dtype == "array<float>" else "array<double>"
    )
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        vec_id.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)
    )
    digest = F.struct(
        *(F.xxhash64(F.lit(half), vector).alias(half) for half in ("high", "low"))
    )
    return embeddings.select(
        vec_id.alias("vec_id"),
        vector.alias("vector"),
        F.when(is_valid, digest).alias("digest"),
    )


def _read_scaled_vectors(rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    """Read the vectors as scaled float64 arrays. Power-of-two scaling is exact and prevents overflow when squaring."""
    sizes = pc.list_value_length(rows["vector"]).to_numpy()
    values = pc.list_flatten(rows["vector"]).to_numpy()
    offsets = arrays.bounds(sizes)
    exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))[1]
    return np.split(
        np.ldexp(values.astype(np.float64), -np.repeat(exponents, sizes)), offsets[1:]
    )[:-1]


def _read_codes(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(
        b"".join(rows["code"].to_numpy(zero_copy_only=False)), np.uint8
    ).reshape(len(rows), -1)


def _fit_quantiser(
    valid_df: DataFrame,
    threshold: float,
    recall: float,
    sample_rows: int,
    bucket_rows: int,
) -> Quantiser:
    with cached(valid_df.select("digest").distinct()) as digests:
        n_buckets = digests.count() / bucket_rows
        sample_df = valid_df.join(
            F.broadcast(digests.orderBy("digest").limit(sample_rows)), "digest"
        )
        sample_table = (
            sample_df.dropDuplicates(["digest"])
            .select("digest.high", "vector")
            .toArrow()
            .sort_by("high")
        )
    sample = _read_scaled_vectors(sample_table) if sample_table else [np.ones(2)]
    [(dimensions, _)] = Counter(map(len, sample)).most_common(1)
    return Quantiser.fit(
        to_unit_vectors(sample, dimensions), n_buckets, threshold, recall
    )


def _encode_vectors(valid_df: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Replace each row's vector with its ``size`` and binary ``code``."""

    def encode_partition(batches):
        for batch in batches:
            codes = quantiser.codes(
                to_unit_vectors(_read_scaled_vectors(batch), len(quantiser.mean))
            )
            code_array = arrays.to_binary_array(
                codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
            )
            yield batch.drop_columns("vector").append_column("code", code_array)

    with_size = valid_df.withColumn("size", F.size("vector").cast("long"))
    return with_size.mapInArrow(
        encode_partition, with_size.drop("vector").schema.add("code", "binary")
    )


def _build_index(
    distinct_df: DataFrame, quantiser: Quantiser, block_rows: int
) -> DataFrame:
    """Assign each code prefix to a bucket in every table, replicating it to each ``tile`` it belongs to.

    A bucket id packs the vector size, table index and key into one integer.
    """

    def assign_buckets(batches):
        for batch in batches:
            tables = batch["size"].to_numpy()[:, None] * MAX_TABLES + np.arange(
                quantiser.tables
            )
            buckets = tables << MAX_KEY_BITS | quantiser.split(_read_codes(batch))
            bucket_lists = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * quantiser.tables, buckets.ravel()
            )
            yield batch.drop_columns("size").append_column("buckets", bucket_lists)

    codes = distinct_df.select("serial", "code", "size")
    with_buckets = codes.mapInArrow(
        assign_buckets, "serial long, code binary, buckets array<long>"
    )
    prefix = F.substring("code", 1, HEAD_BYTES).alias("code")
    entries = with_buckets.select(
        "serial", prefix, F.explode("buckets").alias("bucket")
    )
    skewed = (
        entries.groupBy("bucket")
        .agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
        .filter("blocks > 1")
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    with_blocks = left_join_lookup(entries, skewed, "bucket")
    return tiles.replicate_to_tiles(
        with_blocks, "bucket", tiles.block_id("serial", n_blocks), n_blocks
    ).drop("blocks")


def _candidates(tile: pa.Table, quantiser: Quantiser) -> tuple[np.ndarray, np.ndarray]:
    """Return this tile's row pairs with similar prefixes, unless the available code bits collide in an earlier table."""
    key = tile["tile"][0].as_py()
    block = tile["block"].to_numpy()
    codes = _read_codes(tile)
    left, right = np.divmod(np.flatnonzero(quantiser.close(codes)), len(tile))
    in_tile = left < right if key["low"] == key["high"] else block[left] < block[right]
    left, right = left[in_tile], right[in_tile]
    table = (key["bucket"] >> MAX_KEY_BITS) % MAX_TABLES
    for keys in quantiser.split(codes).T[:table]:
        keys_differ = keys[left] != keys[right]
        left = left[keys_differ]
        right = right[keys_differ]
    return left, right


def _rerank(tile: pa.Table, quantiser: Quantiser, threshold: float) -> pa.Table:
    """Verify a tile's candidates by cosine; return each linked vector's link count and minimum reachable id."""
    tile = tile.sort_by("least_id")
    vectors, (left, right) = np.array(_read_scaled_vectors(tile)), _candidates(
        tile, quantiser
    )
    sq_norms = (vectors * vectors).sum(axis=1)
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[left, right] = (vectors @ vectors.T)[left, right] / np.sqrt(
        sq_norms[left] * sq_norms[right]
    ) >= threshold
    adjacency |= adjacency.T
    labels = np.arange(len(tile))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    columns = [
        tile["serial"],
        adjacency @ tile["copies"].to_numpy(),
        tile["least_id"],
        tile["least_id"].take(labels),
    ]
    return pa.table(columns, ["serial", "links", "node", "parent"]).filter(
        adjacency.any(axis=1)
    )


def _fetch_vectors(valid_df: DataFrame, requested_df: DataFrame) -> DataFrame:
    """Join the full vectors back. Each is read from its minimum-id row, so duplicates do not create a hot key."""
    join_keys = ["digest", "least_id"]
    matched_df = filter_by_keys(
        valid_df.withColumnRenamed("vec_id", "least_id"), requested_df.select(join_keys)
    )
    return (
        matched_df.dropDuplicates(join_keys)
        .join(requested_df, join_keys)
        .drop("digest", "size")
    )


def _search_neighbours(
    valid_df: DataFrame,
    distinct_df: DataFrame,
    index: DataFrame,
    quantiser: Quantiser,
    threshold: float,
) -> DataFrame:
    def select_candidates(tile):
        return tile.drop_columns("code").take(np.union1d(*_candidates(tile, quantiser)))

    candidates = checkpoint(
        index.groupBy("tile").applyInArrow(select_candidates, index.drop("code").schema)
    )
    requested_df = checkpoint(filter_by_keys(distinct_df, candidates.select("serial")))
    with_vectors = candidates.join(
        _fetch_vectors(valid_df, requested_df), "serial"
    ).groupBy("tile")
    schema = "serial long, links long, node long, parent long"
    return with_vectors.applyInArrow(
        lambda tile: _rerank(tile, quantiser, threshold), schema
    )


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    sample_rows: int = 8192,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Link rows of ``embeddings`` (``vec_id``, ``embedding``) whose cosine similarity is at least ``threshold``.

    The quantiser is fitted on at most ``sample_rows`` distinct vectors, sampled by hash, and every row is indexed.
    The key length targets buckets of about ``bucket_rows``, and the number of tables is chosen so that a pair exactly
    at the threshold is found with probability ``recall``. More similar pairs are missed far less often. Similarities
    are computed in double precision, and no pair below the threshold is linked.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of directly linked vectors), ``component_id``
    (the minimum id in the connected component) and ``kept`` (whether the row has that id).

    A vector that is null, empty or all zeros, or contains a null or non-finite value, is never linked. A row with a
    null id is never linked either, and is kept. Vectors of different sizes never link. Duplicate rows count once, and
    rows with the same id share a component. Other columns are ignored, and empty input gives an empty result.
    """
    configure_arrow_batch_size(embeddings.sparkSession)
    prepared_df = _prepare_embeddings(embeddings)
    valid_df = prepared_df.filter("digest IS NOT NULL")
    quantiser = _fit_quantiser(valid_df, threshold, recall, sample_rows, bucket_rows)
    encoded_df = checkpoint(_encode_vectors(valid_df, quantiser))
    deduped_df = encoded_df.groupBy("digest", "size").agg(
        F.min("vec_id").alias("least_id"),
        F.count_distinct("vec_id").alias("copies"),
        F.min("code").alias("code"),
    )
    distinct_df = checkpoint(
        deduped_df.withColumn("serial", F.monotonically_increasing_id())
    )
    matches = checkpoint(
        _search_neighbours(
            valid_df,
            distinct_df,
            _build_index(distinct_df, quantiser, 2 * bucket_rows),
            quantiser,
            threshold,
        )
    )

    link_counts = matches.groupBy("serial").agg(F.sum("links").alias("links"))
    n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    by_digest = distinct_df.join(link_counts, "serial", "left").select(
        "digest", "least_id", n_links
    )
    with_counts = join_group_summary(
        encoded_df.select("vec_id", "digest"), by_digest, "digest"
    ).drop("digest")
    edges = matches.select("node", "parent").union(
        with_counts.select("vec_id", "least_id")
    )
    forest = flatten(edges.filter("parent < node")).withColumnRenamed("node", "vec_id")

    all_rows = with_counts.select("vec_id", "n_links").union(
        prepared_df.filter("digest IS NULL").select("vec_id", F.lit(0))
    )
    component = F.coalesce("parent", "vec_id").alias("component_id")
    is_root = F.col("parent").isNull().alias("kept")
    return all_rows.join(forest, "vec_id", "left").select(
        "vec_id", "n_links", component, is_root
    )
