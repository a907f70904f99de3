"""Language identification with character n-gram models, rejecting documents that no model fits."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.llm import arrays
from jobloom.llm.kneser_ney import CharacterModel, character_ngrams, code_lengths
from jobloom.llm.model_tables import ModelTables
from jobloom.llm.texts import map_texts, split_batches, text_bytes
from jobloom.operators.joins import join_group_summary
from jobloom.operators.ranking import running_total
from jobloom.session import configure_arrow_batch_size
from jobloom.sources.scratch import checkpoint

UNDETERMINED = "und"

# Zero-cost characters added to each text's length, because a short text is weak evidence for rejection.
_GRACE_CHARACTERS = 12
_CALIBRATION_FOLDS = 10
_STEPS_PER_BIT = 100
_BINS_PER_DOUBLING = 16
_COUNTS_PER_TASK = 1_000_000
_PREDICTION_TYPE = (
    "struct<lang: string, score: double, surprise: double, rejected: boolean>"
)


def _build_predictions(
    languages: list[str],
    thresholds: list[float],
    bits: np.ndarray,
    char_counts: np.ndarray,
) -> pa.StructArray:
    is_undetermined = (char_counts == 0) | (not languages)
    best_index = np.where(is_undetermined, -1, bits.argmin(axis=1))
    min_bits = bits.min(axis=1)
    surprisal = min_bits / (char_counts + _GRACE_CHARACTERS)
    fields = {
        "lang": np.array([*languages, UNDETERMINED], object)[best_index],
        "score": np.where(
            is_undetermined, 0, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        ),
        "surprise": pa.array(surprisal, mask=is_undetermined),
        "rejected": surprisal > np.array([*thresholds, -1])[best_index],
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with a character model and a rejection threshold, in bits per character, for each language."""

    languages: list[str]
    models: list[CharacterModel] | ModelTables
    limits: list[float]

    def identify(self, text: Column | str = "text") -> Column:
        """Predict the language of each text, without truncation, and return a struct column:

        - ``lang``: the language with the lowest cross-entropy per character, with ties broken by name.
        - ``score``: its posterior probability among the languages, from 0 to 1.
        - ``surprise``: that cross-entropy in bits, reduced for short texts.
        - ``rejected``: whether ``surprise`` exceeds the language's threshold.

        A text that is null or has no letters is rejected as ``und`` with score 0, as is every text if no language
        was trained. A column expression cannot perform joins, so table-backed models require ``with_verdicts``.
        """
        if isinstance(self.models, ModelTables):
            raise ValueError(
                "These models are too large to travel with a column; use with_verdicts"
            )
        return map_texts(self._judge, _PREDICTION_TYPE, text)

    def with_verdicts(self, docs: DataFrame, output_col: str = "verdict") -> DataFrame:
        """Add the ``identify`` prediction for each ``text`` as a new column. Supports models of any size."""
        if not isinstance(self.models, ModelTables):
            return docs.withColumn(output_col, self.identify())
        languages = self.languages
        thresholds = self.limits
        join_key = f"{output_col}_key"

        @F.arrow_udf(_PREDICTION_TYPE)
        def predict(bits: pa.Array, char_counts: pa.Array) -> pa.Array:
            bits_by_text = bits.flatten().to_numpy().reshape(-1, len(languages))
            return _build_predictions(
                languages, thresholds, bits_by_text, char_counts.to_numpy()
            )

        digest = F.sha2(text_bytes(), 256)
        scored = self.models.code_lengths(
            docs.select(digest.alias("key"), text_bytes())
        )
        predictions = scored.select(
            F.col("key").alias(join_key),
            predict("bits", "characters").alias(output_col),
        )
        return join_group_summary(
            docs.withColumn(join_key, digest), predictions, join_key
        ).drop(join_key)

    def _judge(self, texts: list[bytes]) -> pa.StructArray:
        grams, char_counts = character_ngrams(texts)
        bits = (
            code_lengths(self.models, grams, char_counts)
            if self.models
            else np.zeros((len(texts), 1))
        )
        return _build_predictions(self.languages, self.limits, bits, char_counts)


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's n-gram counts by language and fold, flushing whenever the buffer exceeds its limit."""
    totals = {}

    def flush():
        while totals:
            (lang, is_holdout), (grams, counts) = totals.popitem()
            columns = [
                pa.repeat(lang, len(grams)),
                pa.repeat(is_holdout, len(grams)),
                grams.view(np.int64),
                counts,
            ]
            yield pa.record_batch(columns, ["lang", "aside", "gram", "count"])

    for batch in split_batches(batches, 2 << 20):
        groups = {}
        for row in batch.to_pylist():
            groups.setdefault((row["lang"], row["aside"]), []).append(row["text"])
        for key, texts in groups.items():
            grams, counts = (
                field.to_numpy()
                for field in pc.value_counts(character_ngrams(texts)[0]).flatten()
            )
            previous_grams, previous_counts = totals.get(key, (grams[:0], counts[:0]))
            grams, gram_ids = arrays.factorize(np.concatenate([previous_grams, grams]))
            totals[key] = grams, np.bincount(
                gram_ids, np.concatenate([previous_counts, counts])
            ).astype(np.int64)
        if sum(len(grams) for grams, _ in totals.values()) > _COUNTS_PER_TASK:
            yield from flush()
    yield from flush()


def _prune_counts(counts: DataFrame, max_grams: int) -> pa.Table:
    """Keep at most ``max_grams`` top counts, split evenly across languages, with each language's ``coverage``."""
    binned = counts.withColumn("grade", F.floor(F.log2("count") * _BINS_PER_DOUBLING))
    lang_window = Window.partitionBy("lang")
    bins = (
        binned.groupBy("lang", "grade")
        .agg(F.count("*").alias("grams"), F.sum("count").alias("uses"))
        .withColumn("depth", F.sum("grams").over(lang_window.orderBy(F.desc("grade"))))
        .withColumn("share", F.col("uses") / F.sum("uses").over(lang_window))
    )
    top_bins = running_total(
        bins, [], ["depth", "lang"], F.col("grams"), "spent"
    ).filter(F.col("spent") <= max_grams)
    top_bins = top_bins.select(
        "lang", "grade", F.sum("share").over(lang_window).alias("coverage")
    )
    return binned.join(top_bins, ["lang", "grade"]).toArrow()


def _fit_models(counts: pa.Table, column: str) -> LanguageIdentifier:
    """Fit a model per language. Each uncalibrated threshold is the entropy of a uniform choice from its alphabet."""
    counts = counts.filter(pc.field(column) > 0).sort_by(
        [("lang", "ascending"), ("gram", "ascending")]
    )
    languages = counts["lang"].combine_chunks().dictionary_encode()
    grams = counts["gram"].to_numpy().view(np.uint64)
    gram_counts = counts[column].to_numpy()
    coverage = np.minimum(counts["coverage"].to_numpy(), 1)
    models = [
        CharacterModel.estimate(
            grams[start : start + size],
            gram_counts[start : start + size],
            coverage[start],
        )
        for start, size in zip(*arrays.find_runs(languages.indices.to_numpy()))
    ]
    return LanguageIdentifier(
        languages.dictionary.to_pylist(),
        models,
        [math.log2(model.alphabet) for model in models],
    )


def _fit_models_distributed(
    counts: DataFrame, max_shipped: int, column: str
) -> LanguageIdentifier:
    """Fit the same models and thresholds as ``_fit_models`` without collecting the counts to the driver."""
    gram_counts = counts.select("lang", "gram", F.col(column).alias("count")).filter(
        "count > 0"
    )
    tables = ModelTables.estimate(gram_counts, max_shipped)
    thresholds = [
        math.log2(alphabet_size) for alphabet_size in tables.alphabets.values()
    ]
    return LanguageIdentifier(
        list(tables.alphabets), tables if thresholds else [], thresholds
    )


def _surprisal_histograms(
    identifier: LanguageIdentifier, holdout: DataFrame
) -> dict[str, list[tuple[float, int]]]:
    """Return a surprisal histogram of the holdout texts for each predicted language."""
    predictions = (
        identifier.with_verdicts(holdout)
        .select(F.inline(F.array("verdict")))
        .filter("surprise IS NOT NULL")
    )
    surprisal_bin = F.ceil(F.col("surprise") * _STEPS_PER_BIT) / _STEPS_PER_BIT
    histograms = defaultdict(list)
    for lang, surprisal, num_texts in (
        predictions.groupBy("lang", surprisal_bin).count().collect()
    ):
        histograms[lang].append((surprisal, num_texts))
    return histograms


def _conformal_threshold(
    histogram: list[tuple[float, int]], baseline: float, reject_rate: float
) -> float:
    """Return the surprisal that a new text exceeds with probability at most ``reject_rate``.

    The new text is included as an extra worst-case sample with a surprisal of at least ``baseline``, so a small
    calibration set cannot produce a threshold below that.
    """
    surprisals, counts = zip(
        *sorted(
            [
                *histogram,
                (max([baseline, *(surprisal for surprisal, _ in histogram)]), 1),
            ]
        )
    )
    return float(
        np.quantile(surprisals, 1 - reject_rate, method="inverted_cdf", weights=counts)
    )


def train_language_identifier(
    docs: DataFrame,
    reject_rate: float = 0.001,
    max_grams: int | None = None,
    max_shipped: int = 2_000_000,
) -> LanguageIdentifier:
    """Train a character model for each value of ``lang`` on the full ``text`` of all its documents.

    Thresholds are calibrated to reject at most about ``reject_rate`` of in-distribution documents. A tenth of the
    texts is held out, by hash so that duplicates share a fold, and scored by models trained on the rest.

    All n-grams are used by default. Models with up to ``max_shipped`` n-grams in total are shipped to the executors.
    Larger models stay in tables and are joined, which is slower but gives the same predictions. For compact,
    approximate models, pass ``max_grams`` to cap the number of n-grams; the rarest back off to lower orders.

    Rows with a null language or no letters are ignored, as are other columns. Duplicate rows are counted each time
    they occur. Empty input produces an identifier with no languages.
    """
    configure_arrow_batch_size(docs.sparkSession)
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    labelled = docs.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), text_bytes()
    )
    labelled = labelled.withColumn("aside", is_holdout)
    partials = labelled.mapInArrow(
        _count_ngrams, "lang string, aside boolean, gram long, count long"
    )
    train_count = F.when(F.col("aside"), 0).otherwise(F.col("count"))
    totals = partials.groupBy("lang", "gram").agg(
        F.sum("count").alias("count"), F.sum(train_count).alias("not_aside")
    )
    counts = checkpoint(totals)
    if max_grams is not None:
        fit = partial(_fit_models, _prune_counts(counts, max_grams))
    elif counts.count() <= max_shipped:
        fit = partial(_fit_models, counts.withColumn("coverage", F.lit(1.0)).toArrow())
    else:
        fit = partial(_fit_models_distributed, counts, max_shipped)

    histograms = _surprisal_histograms(fit("not_aside"), labelled.filter("aside"))
    identifier = fit("count")
    uncalibrated = zip(identifier.languages, identifier.limits)
    thresholds = [
        _conformal_threshold(histograms[lang], baseline, reject_rate)
        for lang, baseline in uncalibrated
    ]
    return replace(identifier, limits=thresholds)
