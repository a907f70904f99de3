"""The ``kneser_ney`` models stored as Spark tables, for models too large to ship to the executors.

No n-grams are pruned. Code lengths of the most frequent are shipped with the job, and the rest are looked up with
joins. A context has at most one successor per character, so the model tables have no hot keys.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.llm import arrays
from jobloom.llm.kneser_ney import ORDER, ALPHABET_SIZE, character_ngrams
from jobloom.llm.texts import split_batches
from jobloom.operators.columns import union_all
from jobloom.operators.joins import join_group_summary
from jobloom.sources.scratch import checkpoint


def _gram_suffix(length: int) -> Column:
    return F.col("gram").bitwiseAND(ALPHABET_SIZE**length - 1).alias("gram")


def _gram_context() -> Column:
    return F.shiftrightunsigned("gram", 16)


def _aggregate_by_language(
    df: DataFrame, key: str, weight: Column, output_col: str
) -> DataFrame:
    entries = F.collect_set(F.struct("lang", weight.cast("float")))
    return checkpoint(
        df.groupBy(key).agg(F.map_from_entries(entries).alias(output_col))
    )


def _score_common_ngrams(
    hashes: np.ndarray, costs: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's character count, total bits for n-grams in the sorted ``hashes``, and unmatched n-grams."""
    for batch in split_batches(batches):
        grams, char_counts = character_ngrams(batch["text"].to_pylist())
        indexes, text_ids = arrays.find_sorted_indexes(
            hashes, arrays.mix64(grams)
        ), np.repeat(np.arange(len(batch)), char_counts)
        is_common = indexes >= 0
        bits = [
            np.bincount(text_ids[is_common], lang_costs[indexes[is_common]], len(batch))
            for lang_costs in costs.T
        ]
        offsets = arrays.bounds(np.bincount(text_ids[~is_common], minlength=len(batch)))
        rare_grams = pa.ListArray.from_arrays(
            offsets.astype(np.int32), grams[~is_common].view(np.int64)
        )
        common_bits = pa.array(np.transpose(bits).tolist(), pa.list_(pa.float64()))
        yield pa.record_batch(
            [batch["key"], char_counts, common_bits, rare_grams],
            ["key", "characters", "bits", "rare"],
        )


@dataclass(frozen=True)
class ModelTables:
    """Alphabet sizes sorted by language name, the ``CharacterModel`` weights, and the most frequent n-grams."""

    alphabets: dict[str, int]
    discounted: DataFrame
    leftover: DataFrame
    common: DataFrame

    @classmethod
    def estimate(cls, counts: DataFrame, max_shipped: int) -> "ModelTables":
        """Fit from the ``count`` per ``lang`` and ``gram``. At most ``max_shipped`` code lengths ship with a job."""
        levels = [counts]
        for order in range(ORDER - 1, 0, -1):
            levels.append(levels[-1].groupBy("lang", _gram_suffix(order)).count())
        all_counts = checkpoint(
            union_all(
                df.withColumn("order", F.lit(ORDER - i)) for i, df in enumerate(levels)
            )
        )
        alphabet_sizes = dict(
            sorted(
                all_counts.filter(F.col("order") == 1).groupBy("lang").count().collect()
            )
        )

        singletons, doubletons = (
            F.count_if(F.col("count") == frequency) for frequency in (1, 2)
        )
        clipped = F.least(
            F.greatest(
                (singletons + 1) / (singletons + 2 * doubletons + 2), F.lit(0.1)
            ),
            F.lit(0.9),
        )
        discounts = all_counts.groupBy("lang", "order").agg(clipped.alias("discount"))
        window = Window.partitionBy("lang", "context")
        discount = F.col("discount")
        total = F.col("total")
        gram_stats = (
            all_counts.join(F.broadcast(discounts), ["lang", "order"])
            .withColumn("context", _gram_context())
            .withColumns(
                {
                    "total": F.sum("count").over(window),
                    "followers": F.count("*").over(window),
                }
            )
        )
        by_frequency = (
            counts.groupBy("gram")
            .agg(F.sum("count").alias("uses"))
            .orderBy(F.desc("uses"), "gram")
        )
        return cls(
            alphabet_sizes,
            _aggregate_by_language(
                gram_stats, "gram", (F.col("count") - discount) / total, "discounted"
            ),
            _aggregate_by_language(
                gram_stats, "context", discount * F.col("followers") / total, "leftover"
            ),
            by_frequency.limit(max_shipped // max(len(alphabet_sizes), 1)).select(
                "gram"
            ),
        )

    def code_lengths(self, texts: DataFrame) -> DataFrame:
        """Return ``characters`` and per-model ``bits`` for each ``key``, which must identify a single ``text``."""
        common_costs = self._costs(self.common).toArrow()
        hashes = arrays.mix64(common_costs["gram"].to_numpy().astype(np.uint64))
        costs = (
            common_costs["bits"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(self.alphabets))
        )
        sort_order = np.argsort(hashes)
        schema = "key string, characters long, bits array<double>, rare array<long>"
        common_scores = texts.mapInArrow(
            partial(_score_common_ngrams, hashes[sort_order], costs[sort_order]), schema
        )
        common_scores = checkpoint(common_scores.dropDuplicates(["key"]))

        rare_grams = common_scores.select("key", F.explode("rare").alias("gram"))
        rare_scores = join_group_summary(
            rare_grams, self._costs(rare_grams.select("gram").distinct()), "gram"
        )
        total_bits = F.array(
            *(
                F.sum(F.col("bits")[lang_index])
                for lang_index in range(len(self.alphabets))
            )
        )
        scores = union_all([common_scores.drop("rare"), rare_scores.drop("gram")])
        return scores.groupBy("key").agg(
            F.max("characters").alias("characters"), total_bits.alias("bits")
        )

    def _costs(self, grams: DataFrame) -> DataFrame:
        """Compute per-model ``bits`` for the given distinct n-grams, interpolating from the lowest order up."""

        def interpolate(lang: Column, lower_order_prob: Column) -> Column:
            backoff_weight, discounted = (
                F.try_element_at(name, lang) for name in ("leftover", "discounted")
            )
            return lower_order_prob * F.coalesce(
                backoff_weight, F.lit(1.0)
            ) + F.coalesce(discounted, F.lit(0.0))

        grams = checkpoint(grams)
        languages = F.lit(list(self.alphabets))
        probs = grams.sparkSession.range(1).select(
            "id", F.array_repeat(F.lit(1 / ALPHABET_SIZE), len(self.alphabets))
        )
        for order in range(1, ORDER + 1):
            suffixes = (
                grams
                if order == ORDER
                else grams.select(_gram_suffix(order)).distinct()
            )
            probs = (
                suffixes.withColumns(
                    {"shorter": _gram_suffix(order - 1), "context": _gram_context()}
                )
                .join(self.discounted, "gram", "left")
                .join(self.leftover, "context", "left")
                .join(probs.toDF("shorter", "lower"), "shorter")
                .select(
                    "gram",
                    F.zip_with(languages, "lower", interpolate).alias("probabilities"),
                )
            )
        return probs.select(
            "gram",
            F.transform("probabilities", lambda prob: -F.log2(prob)).alias("bits"),
        )
