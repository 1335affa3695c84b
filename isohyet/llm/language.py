"""Language identification with a byte-level bidirectional GRU.

The network is trained on a bounded sample of labelled documents and applied to the full corpus. It
classifies every byte of a text, window by window, and averages the probabilities per document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    desc,
    greatest,
    length,
    lit,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from isohyet.llm import frames, gru, ragged

UNDETERMINED = "und"

WINDOW_BYTES = 256
WINDOW_BATCH_SIZE = 768


def _build_padded_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return slices of ``data`` as a (time, window) array, padded to the longest slice."""
    timesteps = np.arange(lengths.max())[:, None]
    symbols = data.take(starts + timesteps, mode="clip").astype(np.int16)
    return np.where(timesteps < lengths, symbols, gru.PADDING)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: gru.Network

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return (text, language) probabilities averaged over bytes, with zeros for empty texts."""
        data, offsets = ragged.get_string_buffers(texts)
        text_indices, lengths = ragged.split_lengths(np.diff(offsets), WINDOW_BYTES)
        starts = ragged.lengths_to_offsets(lengths)
        length_order = np.argsort(lengths, kind="stable")
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(lengths), WINDOW_BATCH_SIZE):
            batch = length_order[batch_start : batch_start + WINDOW_BATCH_SIZE]
            byte_probs = self.network.probabilities(
                _build_padded_windows(data, starts[batch], lengths[batch])
            )
            np.add.at(totals, text_indices[batch], byte_probs.sum(axis=0).T)
        return totals / np.maximum(np.diff(offsets), 1)[:, None]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            probabilities = self.probabilities(texts)[has_letter]
            labels[has_letter] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letter] = probabilities.max(axis=1).clip(0, 1)
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


@dataclass(frozen=True)
class LanguageTrainer:
    """Train a language identification model with the given hyperparameters.

    The sample has at most ``sample_rows`` documents, split evenly across the ``max_languages`` most
    frequent languages. Each document contributes ``sample_chars`` characters from a random offset.
    """

    sample_rows: int = 16_000
    sample_chars: int = 512
    max_languages: int = 256
    units: int = 8
    steps: int = 300
    batch_windows: int = 96
    window_bytes: int = 48
    rate: float = 0.04
    seed: int = 42

    def fit(self, docs: DataFrame) -> LanguageModel:
        """Train on rows with a non-null ``lang`` and at least one letter in ``text``.

        Duplicate texts count once. If no rows qualify, the model has no languages.
        """
        sample = self._sample(docs)
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        rng = np.random.default_rng(self.seed)
        network = gru.Network.initial(self.units, len(languages), rng)
        if len(languages) > 1:
            batches = self._batches(sample["text"].combine_chunks(), labels, rng)
            network = gru.train_with_adam(
                network, batches, np.linspace(self.rate, 0, self.steps, False)
            )
        return LanguageModel(tuple(languages), network)

    def _sample(self, docs: DataFrame) -> pa.Table:
        labelled = docs.select(
            col("lang").cast("string"), frames.text_or_empty()
        ).dropna()
        lang_counts = labelled.groupBy("lang").count().orderBy(desc("count"), "lang")
        lang_counts = lang_counts.limit(self.max_languages).collect()
        fractions = [
            (lang, self.sample_rows / len(lang_counts) / count)
            for lang, count in lang_counts
        ]
        fraction_map = create_map(*(lit(value) for pair in fractions for value in pair))
        text_hash = shiftrightunsigned(xxhash64("text", lit(self.seed)), 1)
        is_sampled = (
            text_hash / 2.0**63 < fraction_map.cast("map<string,double>")[col("lang")]
        )
        start = text_hash % greatest(length("text") - self.sample_chars + 1, lit(1)) + 1
        excerpt = substring("text", start.cast("int"), self.sample_chars)
        excerpts = labelled.filter(is_sampled & _has_letter()).select(
            "lang", excerpt.alias("text")
        )
        shuffled = excerpts.distinct().orderBy(xxhash64("text"), "lang")
        return shuffled.limit(self.sample_rows).toArrow()

    def _batches(
        self, texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        data, offsets = ragged.get_string_buffers(texts)
        text_lengths = np.diff(offsets)
        while True:
            rows = rng.integers(len(labels), size=self.batch_windows)
            lengths = np.minimum(text_lengths[rows], self.window_bytes)
            starts = offsets[rows] + rng.integers(text_lengths[rows] - lengths + 1)
            yield _build_padded_windows(data, starts, lengths), labels[rows]


def _has_letter() -> Column:
    return frames.text_or_empty().rlike(r"\p{L}")


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    frames.distribute_package(spark)
    return predict_language(frames.text_or_empty())


def detect_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred`` and its probability ``score`` per row.

    Predictions use the full text and nothing else, so null or duplicate ids and extra columns have
    no effect. Ties are broken alphabetically. The result is ``und`` with score 0 if the text is
    null or has no letters, or if the model has no languages. Empty input gives empty output.
    """
    predictions = docs.select(
        frames.doc_id(), _prediction_column(docs.sparkSession, model).alias("found")
    )
    return predictions.select("doc_id", "found.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows, unchanged, whose text scores at least ``min_score`` for a known language.

    A model with no languages cannot score texts, so only those without letters are dropped.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    prediction = _prediction_column(docs.sparkSession, model)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
