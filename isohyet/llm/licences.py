"""Licence notice detection using a positional inverted index of rare words.

The first pass computes the inverse document frequency (IDF) of each template word. The highest-IDF
words of each template's rarest key phrase are then indexed with their offsets. In the second pass,
each occurrence of an indexed word gives a candidate start position for its phrase. Where all
postings of a phrase agree, the phrase is verified word by word. A template matches if all its key
phrases occur near their expected offsets and enough of its other words occur around them.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.llm import frames, ragged
from isohyet.llm.licence_templates import MENTION_TEMPLATES, NOTICE_TEMPLATES, Template
from isohyet.llm.words import vocabulary_indices, split_words

# Number of words indexed from each template's rarest key phrase.
INDEXED_WORDS = 2

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATOR_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)

_MATCH_DTYPE = np.dtype(
    [("row", "i8"), ("word", "i8"), ("template", "i8"), ("score", "f8")]
)


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = ragged.get_string_buffers(texts)
    normalised = np.frombuffer(data.tobytes().translate(_SEPARATOR_TABLE), np.uint8)
    return split_words(ragged.to_binary_array(normalised, offsets).view(pa.string()))


@dataclass(frozen=True)
class _Texts:
    """A batch of texts encoded as licence vocabulary indices, with -1 for unknown words."""

    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array) -> "_Texts":
        words, offsets = _tokenise(texts)
        return cls(vocabulary_indices(words, vocabulary), offsets)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def hold(
        self, rows: np.ndarray, starts: np.ndarray, phrase: np.ndarray
    ) -> np.ndarray:
        """Check whether ``phrase`` occurs at each start position, within the bounds of that row."""
        is_match = (starts >= self.offsets[rows]) & (
            starts + len(phrase) <= self.offsets[rows + 1]
        )
        for offset, word in enumerate(phrase):
            is_match &= self.words.take(starts + offset, mode="clip") == word
        return is_match

    def hold_near(
        self, rows: np.ndarray, starts: np.ndarray, phrase: np.ndarray, slack: int
    ):
        shifted_starts = starts[:, None] + np.arange(-slack, slack + 1)
        return self.hold(rows[:, None], shifted_starts, phrase).any(axis=1)

    def occurrences(self, query_words: np.ndarray) -> dict[int, np.ndarray]:
        """Map each query word that occurs in the batch to its positions."""
        positions = np.flatnonzero(self.words >= 0)
        positions = positions[np.isin(self.words[positions], query_words)]
        positions = positions[np.argsort(self.words[positions], kind="stable")]
        words, run_starts = np.unique(self.words[positions], return_index=True)
        return dict(zip(words.tolist(), np.split(positions, run_starts[1:])))


class _Index:
    def __init__(
        self, templates: Sequence[Template], vocabulary: pa.Array, idf: np.ndarray
    ):
        self.idf = idf
        self.words = []
        self.phrases = []
        self.postings = defaultdict(list)
        for template_id, template in enumerate(templates):
            segments = _Texts.of(
                pa.array(re.split(r"[\[\]]", template.text)), vocabulary
            )
            phrases = list(map(slice, segments.offsets[1:-1:2], segments.offsets[2::2]))
            if not phrases or any(phrase.start == phrase.stop for phrase in phrases):
                raise ValueError(
                    f"template '{template.name}' needs key phrases in brackets"
                )
            phrases.sort(key=lambda phrase: -idf[segments.words[phrase]].max())
            self.words.append(segments.words)
            self.phrases.append(phrases)
            rarest_phrase = segments.words[phrases[0]]
            for offset in np.argsort(-idf[rarest_phrase], kind="stable")[
                :INDEXED_WORDS
            ]:
                self.postings[int(rarest_phrase[offset])].append((template_id, offset))

    def _candidates(self, texts: _Texts) -> Iterator[tuple[int, np.ndarray]]:
        """Yield, per template, the start positions where all postings of its rarest phrase match."""
        candidate_starts = defaultdict(list)
        for word, positions in texts.occurrences(np.array(list(self.postings))).items():
            for template_id, offset in self.postings[word]:
                candidate_starts[template_id].append(
                    positions[positions >= offset] - offset
                )
        for template_id, starts in candidate_starts.items():
            if len(starts) == min(
                INDEXED_WORDS,
                len(self.words[template_id][self.phrases[template_id][0]]),
            ):
                yield template_id, reduce(np.intersect1d, starts)

    def matches(self, texts: _Texts, slack: int, min_score: float) -> np.ndarray:
        results = [np.empty(0, _MATCH_DTYPE)]
        for template_id, starts in self._candidates(texts):
            words, (rarest_phrase, *other_phrases) = (
                self.words[template_id],
                self.phrases[template_id],
            )
            rows = texts.rows_at(starts)
            template_starts = starts - rarest_phrase.start
            is_match = texts.hold(rows, starts, words[rarest_phrase])
            for phrase in other_phrases:
                is_match &= texts.hold_near(
                    rows, template_starts + phrase.start, words[phrase], slack
                )
            rows = rows[is_match]
            template_starts = template_starts[is_match]

            missing_idf = np.zeros(len(rows))
            for offset, word in enumerate(words):
                missing_idf += self.idf[word] * ~texts.hold_near(
                    rows, template_starts + offset, [word], slack
                )
            scores = 1 - missing_idf / self.idf[words].sum()
            match_starts = np.maximum(template_starts - texts.offsets[rows], 0)
            columns = [rows, match_starts, np.full(len(rows), template_id), scores]
            results.append(
                np.rec.fromarrays(columns, _MATCH_DTYPE)[scores >= min_score]
            )
        return np.sort(np.concatenate(results))


def _inverse_document_frequencies(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    vocab_size = len(vocabulary)

    def count_documents(batches):
        # The extra last element holds the total document count.
        counts = np.zeros(vocab_size + 1, np.int64)
        for batch in ragged.slice_batches(batches):
            encoded = _Texts.of(batch["text"], vocabulary)
            positions = np.flatnonzero(encoded.words >= 0)
            doc_word_pairs = np.unique(
                encoded.rows_at(positions) * vocab_size + encoded.words[positions]
            )
            counts += np.append(
                np.bincount(doc_word_pairs % vocab_size, minlength=vocab_size),
                len(batch),
            )
        yield pa.record_batch({"word": np.arange(vocab_size + 1), "documents": counts})

    partial_counts = frames.map_batches(
        texts, count_documents, "word long, documents long"
    )
    counts = np.zeros(vocab_size + 1)
    for word, doc_count in (
        partial_counts.groupBy("word").agg(F.sum("documents")).collect()
    ):
        counts[word] = doc_count
    return 1 + np.log((counts[-1] + 1) / (counts[:-1] + 1))


def scan(
    docs: DataFrame,
    templates: Sequence[Template] = MENTION_TEMPLATES + NOTICE_TEMPLATES,
    slack: int = 4,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all licence ``matches``, ordered by position, per row.

    Each match has a ``template`` name, a ``label``, a zero-based start position ``word``, and a
    ``score``: the IDF-weighted fraction of template words found within ``slack`` words of their
    expected position. A-Z are lowercased, and ASCII punctuation separates words.

    Null or empty texts have no words and no matches, and long texts are not truncated. Overlapping
    matches are all reported. Rows with null or duplicate ids each get their own result. Extra
    columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(frames.doc_id(), frames.text_or_empty())
    names, labels, notices = map(pa.array, zip(*templates))
    vocabulary = _tokenise(notices)[0].unique()
    idf = _inverse_document_frequencies(texts.select("text"), vocabulary)
    index = _Index(templates, vocabulary, idf)

    def scan_texts(batches):
        for batch in ragged.slice_batches(batches):
            encoded = _Texts.of(batch["text"], vocabulary)
            match_records = index.matches(encoded, slack, min_score)
            fields = {
                "template": names.take(match_records["template"]),
                "label": labels.take(match_records["template"]),
                "word": match_records["word"],
                "score": match_records["score"],
            }
            match_offsets = np.searchsorted(
                match_records["row"], np.arange(len(batch) + 1)
            )
            matches = ragged.to_list_array(
                pa.record_batch(fields).to_struct_array(), match_offsets
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(encoded.offsets),
                    "matches": matches,
                }
            )

    match_type = "struct<template: string, label: string, word: long, score: double>"
    schema = f"doc_id long, n_words long, matches array<{match_type}>"
    return frames.map_batches(texts, scan_texts, schema)
