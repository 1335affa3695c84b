"""Score texts with a hidden Markov language model.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. The states
emit a bounded set of symbols: the end token, one symbol per frequent word, and suffix buckets for
all other words. Within a bucket, a word's probability is proportional to its smoothed count, with
one pseudocount reserved for unseen words. Exact word counts stay in a distributed table, and only
the most frequent words are broadcast.
"""

from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    zeroifnull,
)

from isohyet.llm import frames, ragged, skew
from isohyet.llm.markov import Chain
from isohyet.llm.words import frequent_words, vocabulary_indices, split_words

# Additive smoothing pseudocount, applied to both seen and unseen words.
SMOOTHING = 0.5

# Symbol id layout: suffix buckets, then the end token, then the frequent words.
SUFFIX_BUCKETS = 1021
END = SUFFIX_BUCKETS

_TEXT_BYTES = 2 * ragged.SLICE_BYTES


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    """Hash the last three bytes of each word to a suffix bucket."""
    data, offsets = ragged.get_string_buffers(words)
    suffixes = np.zeros(len(words), np.int32)
    for from_end in (3, 2, 1):
        suffixes = (
            suffixes << 8 | data[np.maximum(offsets[1:] - from_end, offsets[:-1])]
        )
    return suffixes % SUFFIX_BUCKETS


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words by descending count. The first ``own_symbols`` each get a symbol."""

    words: pa.Array
    counts: np.ndarray
    own_symbols: int
    class_tokens: np.ndarray
    class_words: np.ndarray
    texts: int

    @property
    def symbol_counts(self) -> np.ndarray:
        return np.concatenate(
            [self.class_tokens, [self.texts], self.counts[: self.own_symbols]]
        )

    @property
    def distinct_tokens(self) -> int:
        return int(self.class_words.sum()) + self.own_symbols + (self.texts > 0)

    def symbols(self, words: pa.Array, indices: np.ndarray) -> np.ndarray:
        has_symbol = (indices >= 0) & (indices < self.own_symbols)
        return np.where(has_symbol, END + 1 + indices, _hash_suffixes(words)).astype(
            np.uint16
        )


@dataclass(frozen=True)
class HiddenMarkovModel:
    chain: Chain
    lexicon: Lexicon
    word_counts: DataFrame


@dataclass(frozen=True)
class MarkovTrainer:
    """Baum-Welch trainer. Each iteration covers every token of every text.

    The top ``lexicon_words`` words are broadcast. Of those, up to ``symbol_words`` that occur at
    least ``min_count`` times become symbols. Training, but not scoring, restarts the chain every
    ``segment_tokens`` tokens to bound the memory used by the backward pass.
    """

    states: int = 8
    iterations: int = 6
    lexicon_words: int = 2**18
    symbol_words: int = 2**15
    min_count: int = 5
    segment_tokens: int = 512
    prior: float = 0.05
    seed: int = 42

    def __post_init__(self) -> None:
        if END + 1 + self.symbol_words > 2**16:
            raise ValueError(f"at most {2**16 - END - 1} words can be symbols")

    def fit(self, docs: DataFrame) -> HiddenMarkovModel:
        """Fit on the ``text`` column, including duplicates. Empty input gives a uniform model."""
        texts = docs.select(frames.text_or_empty())
        partial = frames.map_batches(texts, _count_words, "word string, count long")
        counts = frames.stored(
            partial.groupBy("word").agg(F.sum("count").alias("count")), "words"
        )
        lexicon = self._lexicon(counts, texts.count())
        segments = frames.stored(self._segments(texts, lexicon), "segments")
        chain = Chain.initial(lexicon.symbol_counts, self.states, self.seed)
        for _ in range(self.iterations):
            chain = Chain.from_counts(_expected_counts(segments, chain), self.prior)
        return HiddenMarkovModel(chain, lexicon, counts)

    def _lexicon(self, word_counts: DataFrame, n_texts: int) -> Lexicon:
        top_words = frequent_words(word_counts, self.lexicon_words).toArrow()
        top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
        words = top_words["word"].combine_chunks()
        counts = top_words["count"].to_numpy()
        n_word_symbols = min(self.symbol_words, int((counts >= self.min_count).sum()))

        schema = "ending int, tokens long, words long"
        partial = frames.map_batches(word_counts, _count_suffix_buckets, schema)
        totals = -_suffix_bucket_totals(words[:n_word_symbols], counts[:n_word_symbols])
        for bucket, *sums in partial.groupBy("ending").sum("tokens", "words").collect():
            totals[:, bucket] += sums
        return Lexicon(words, counts, n_word_symbols, *totals, n_texts)

    def _segments(self, texts: DataFrame, lexicon: Lexicon) -> DataFrame:
        lexicon_bc = texts.sparkSession.sparkContext.broadcast(lexicon)

        def to_segments(batches):
            for batch in ragged.slice_batches(batches, budget=_TEXT_BYTES):
                words, offsets = split_words(batch["text"])
                symbols = lexicon_bc.value.symbols(
                    words, vocabulary_indices(words, lexicon_bc.value.words)
                )
                _, lengths = ragged.split_lengths(
                    np.diff(offsets) + 1, self.segment_tokens
                )
                terminated = np.insert(symbols, offsets[1:], END)
                bounds = ragged.lengths_to_offsets(lengths)
                yield pa.record_batch(
                    {"symbols": ragged.to_binary_array(terminated, bounds)}
                )

        return frames.map_batches(texts, to_segments, "symbols binary")


def _count_words(batches):
    for batch_group in ragged.group_batches(batches, 5 * _TEXT_BYTES):
        words = [split_words(batch["text"])[0] for batch in batch_group]
        yield pa.record_batch(
            pa.chunked_array(words).value_counts().flatten(), ["word", "count"]
        )


def _suffix_bucket_totals(words: pa.Array, counts: np.ndarray) -> np.ndarray:
    buckets = _hash_suffixes(words)
    totals = [
        np.bincount(buckets, weights, SUFFIX_BUCKETS) for weights in (counts, None)
    ]
    return np.array(totals, np.int64)


def _count_suffix_buckets(batches):
    for batch in batches:
        n_tokens, n_words = _suffix_bucket_totals(
            batch["word"], batch["count"].to_numpy()
        )
        buckets = np.arange(SUFFIX_BUCKETS, dtype=np.int32)
        yield pa.record_batch({"ending": buckets, "tokens": n_tokens, "words": n_words})


def _expected_counts(segments: DataFrame, chain: Chain) -> np.ndarray:
    """Run one E-step: accumulate expected counts per partition, then sum them by matrix row."""
    chain_bc = segments.sparkSession.sparkContext.broadcast(chain)
    shape = chain.counts_shape
    state_cols = [f"state_{state}" for state in range(shape[1])]

    def count_partition(batches):
        counts = np.zeros(shape)
        for batch in ragged.slice_batches(batches, "symbols", budget=2**19):
            data, offsets = ragged.get_string_buffers(batch["symbols"])
            counts += chain_bc.value.expected_counts(
                data.view(np.uint16), np.diff(offsets) // 2
            )
        rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch([rows, *counts[rows].T], ["row", *state_cols])

    schema = ", ".join(["row long", *(f"{state} double" for state in state_cols)])
    totals = (
        frames.map_batches(segments, count_partition, schema)
        .groupBy("row")
        .sum(*state_cols)
    )
    rows, *columns = (column.to_numpy() for column in totals.toArrow().columns)
    chain_bc.unpersist()
    counts = np.zeros(shape)
    counts[rows] = np.transpose(columns)
    return counts


def _score_slice(
    batch: pa.RecordBatch, chain: Chain, lexicon: Lexicon
) -> pa.RecordBatch:
    """Score a batch, treating out-of-lexicon words as unseen and returning them in ``rare``."""
    words, offsets = split_words(batch["text"])
    word_indices = vocabulary_indices(words, lexicon.words)
    lengths = np.diff(offsets)
    symbols = lexicon.symbols(words, word_indices)
    doc_indices = ragged.parent_indices(lengths)
    log_counts = np.log10(np.append(lexicon.counts, 0) + SMOOTHING)[word_indices]
    log_masses = np.log10(lexicon.class_tokens + SMOOTHING * (lexicon.class_words + 1))
    in_bucket_scores = np.where(
        symbols < SUFFIX_BUCKETS, log_counts - log_masses.take(symbols, mode="clip"), 0
    )
    symbol_scores = chain.log_likelihoods(
        np.insert(symbols, offsets[1:], END), lengths + 1
    )
    rare_positions = np.flatnonzero(word_indices < 0)
    rare_offsets = np.searchsorted(rare_positions, offsets)
    end_log_count = log10(lexicon.texts + SMOOTHING)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": lengths + 1,
            "n_known": lengths - np.diff(rare_offsets) + (lexicon.texts > 0),
            "log_counts": np.bincount(doc_indices, log_counts, len(batch))
            + end_log_count,
            "score": np.bincount(doc_indices, in_bucket_scores, len(batch))
            + symbol_scores,
            "rare": ragged.to_list_array(words.take(rare_positions), rare_offsets),
        }
    )


def score(docs: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    """Compute ``score``, the exact log10 probability of each full text under the model.

    Also returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``
    and ``base_score``, the log10 probability under a smoothed unigram model.

    Null or empty text is scored as a single end token, and scaling prevents underflow on long
    texts. Rows with a null or duplicate id are each scored. Extra columns are ignored, and empty
    input gives an empty result.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast((model.chain, model.lexicon))

    def score_texts(batches):
        for batch in ragged.slice_batches(batches, budget=_TEXT_BYTES):
            yield _score_slice(batch, *model_bc.value)

    raw_scores = frames.map_batches(
        docs.select(frames.doc_id(), frames.text_or_empty()),
        score_texts,
        "doc_id long, n_tokens long, n_known long, log_counts double, score double, "
        "rare array<string>",
    )
    raw_scores = frames.stored(
        raw_scores.withColumn("row", monotonically_increasing_id()), "scores"
    )
    # The join key may be skewed: a word that is rare in training can dominate the scored texts.
    rare_words = raw_scores.select("row", posexplode("rare").alias("place", "word"))
    known_words = skew.salted_lookup_join(rare_words, model.word_counts, "word")
    corrections = known_words.groupBy("row").agg(
        count("*").alias("seen"),
        F.sum(F.log10(col("count") / SMOOTHING + 1)).alias("gain"),
    )
    gain = zeroifnull("gain")
    train_tokens = int(model.lexicon.symbol_counts.sum())
    log_mass = log10(train_tokens + SMOOTHING * (model.lexicon.distinct_tokens + 1))
    return raw_scores.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("seen")).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("log_counts") + gain - col("n_tokens") * log_mass).alias("base_score"),
        (col("score") + gain).alias("score"),
    )
