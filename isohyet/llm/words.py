"""Split texts into words and select the most frequent ones."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, octet_length

from isohyet.llm.ragged import lengths_to_offsets

# Longer words are excluded from broadcast tables to bound their size.
MAX_FREQUENT_WORD_LENGTH = 64


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning flattened words and text offsets."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    if is_nonempty.all():
        return words, offsets
    return words.filter(is_nonempty), lengths_to_offsets(is_nonempty)[offsets]


def vocabulary_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the vocabulary index of each word, or -1 for out-of-vocabulary words."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()


def frequent_words(word_counts: DataFrame, limit: int) -> DataFrame:
    """Return the ``word, count`` rows above the lowest count cutoff that keeps at most ``limit``.

    The cutoff comes from a histogram of the counts, which avoids a single-partition sort of words.
    """
    short_words = word_counts.filter(octet_length("word") <= MAX_FREQUENT_WORD_LENGTH)
    histogram = short_words.groupBy("count").agg(count("*").alias("words"))
    top_bins = histogram.orderBy(desc("count")).limit(limit + 1).toArrow()
    excluded_counts = top_bins["count"].to_numpy()[
        np.cumsum(top_bins["words"].to_numpy()) > limit
    ]
    return short_words.filter(col("count") > int(excluded_counts.max(initial=0)))
