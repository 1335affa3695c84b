"""Exact substring deduplication: remove every repeated passage in a corpus (Lee et al., 2022).

Building one suffix index over the corpus would shuffle all of its bytes on every pass. Instead,
the index is partitioned so that identical windows always land in the same partition:

1. Split texts into segments, keyed by the anchor shared by all windows in a segment. A segment with
   a unique anchor cannot contain a repeat. Identical segments collapse into one weighted row.
2. Recursively split hot keys, which have too many distinct segments, by extending their anchors.
3. In each task, build the Burrows-Wheeler transforms of small shards of segments and merge them.
   An interval of rows sharing a full window is a repeat if its total weight is at least two.
4. Join each segment's repeated spans back to all of its occurrences.

Identical segments are identified by a 128-bit hash, and windows are compared byte for byte.
"""

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    array_repeat,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh64_intdigest

from isohyet.llm import anchors, bwt, frames, ragged, skew
from isohyet.llm.expressions import concat_bytes, let
from isohyet.session import get_shuffle_partitions

WINDOW_BYTES = 400
LONGEST_WINDOW = 2**14

# Shards are sized to sort within the CPU cache, and merged once all rows for their key are read.
SHARD_SYMBOLS = 2**16 - 257
MERGE_SYMBOLS = 4 * SHARD_SYMBOLS

# Each split of a hot key divides the number of window bytes outside its anchor by this factor.
_SPLIT_WAYS = 8


def remove_repeats(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte offsets ``begin, end``,
    and the remaining bytes as ``kept``. All occurrences are removed, including overlapping ones
    within a text. Matches are found in the original UTF-8 input and never cross documents.

    Nothing is removed from texts that are null, empty or shorter than the window, and long texts
    are searched in full. Duplicate rows count as repeats, and rows with a null id are processed
    normally. Extra columns are ignored, and empty input gives an empty result.
    """
    with_spans = _with_repeated_spans(
        docs.select(frames.doc_id(), frames.text_or_empty()), window
    )
    text = col("row.text").cast("binary")
    return with_spans.select(
        "row.doc_id",
        length(text).cast("long").alias("n_bytes"),
        "spans",
        let(text, lambda content: _remove_spans(content, col("spans"))).alias("kept"),
    )


def cut_repeats(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Strip the spans found by ``remove_repeats`` from ``text``, preserving other columns.

    Characters only partly covered by a span are kept. Rows reduced to empty or whitespace-only text
    are dropped. Rows without repeats pass through unchanged, even if their text is null or empty.
    """

    def strip_spans(content: Column) -> Column:
        spans = transform(
            "spans", lambda span: _align_to_char_boundaries(content, span)
        )
        return let(spans, lambda aligned: _remove_spans(content, aligned)).cast(
            "string"
        )

    text = col("row.text").cast("string")
    is_unchanged = size("spans") == 0
    remaining = when(is_unchanged, text).otherwise(
        let(text.cast("binary"), strip_spans)
    )
    cleaned = _with_repeated_spans(docs, window).withColumn(
        "row", col("row").withField("text", remaining)
    )
    return cleaned.filter(is_unchanged | text.rlike(r"\S")).select("row.*")


def _remove_spans(content: Column, spans: Column) -> Column:
    begins = array_prepend(spans["end"], 0)
    ends = array_append(spans["begin"], length(content))
    parts = zip_with(
        begins, ends, lambda begin, end: substring(content, begin + 1, end - begin)
    )
    return concat_bytes(parts)


def _align_to_char_boundaries(content: Column, span: Column) -> Column:
    def find_boundary(offset: Column, direction: int) -> Column:
        def skip_continuation_byte(position: Column, _: Column) -> Column:
            is_continuation = substring(content, position + 1, 1).between(
                b"\x80", b"\xbf"
            )
            return when(is_continuation, position + direction).otherwise(position)

        return aggregate(array_repeat(lit(0), 3), offset, skip_continuation_byte)

    begin = find_boundary(span["begin"], 1)
    end = find_boundary(span["end"], -1)
    return struct(begin.alias("begin"), greatest(begin, end).alias("end"))


def _with_repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return each input row as a ``row`` struct with its sorted, maximal repeated ``spans``."""
    if not 1 <= window <= LONGEST_WINDOW:
        raise ValueError(f"the window must be 1 to {LONGEST_WINDOW} bytes")
    texts = docs.select(frames.row_key(), frames.text_or_empty())
    occurrences = _find_shared_anchor_segments(texts, window)
    representative = F.min(struct("row_key", "start", "size", "anchor")).alias(
        "example"
    )
    candidates = occurrences.groupBy("key", "digest").agg(
        count("*").alias("weight"), representative
    )
    candidates = _filter_candidate_segments(
        candidates.select("key", "digest", "weight", "example.*"), window
    )
    slack = window - anchors.anchor_size(window) + 1
    duplicate_keys = (
        occurrences.filter("start = 0").groupBy("row_key").count().filter("count > 1")
    )
    segments = _fetch_segment_bytes(
        candidates, frames.deduplicate_by_row_key(texts, duplicate_keys), window
    )
    segment_spans = _find_repeated_spans(segments, candidates, window, slack)

    span = struct(
        *((col("start") + col(field)).alias(field) for field in ("begin", "end"))
    )
    spans = skew.salted_lookup_join(
        occurrences.select("digest", "row_key", "start"), segment_spans, "digest"
    )
    merged_spans = let(sort_array(collect_set(span)), _merge_spans)
    spans = spans.groupBy("row_key").agg(merged_spans.alias("spans"))
    spans = frames.broadcast_if_small(frames.stored(spans, "spans"), size("spans"))
    joined = frames.to_keyed_rows(docs).join(spans, "row_key", "left")
    return joined.select("row", coalesce("spans", array()).alias("spans"))


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both ``begin`` and ``end`` must be ascending."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["end"] < right["begin"], lit(True))

    first_spans = F.filter(spans, lambda span, i: has_gap(get(spans, i - 1), span))
    last_spans = F.filter(spans, lambda span, i: has_gap(span, get(spans, i + 1)))
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _find_shared_anchor_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return the location and hashes, but not the bytes, of segments with a non-unique anchor."""

    def locate_in_partition(batches):
        for batch in ragged.slice_batches(batches):
            yield from _locate_segments(batch, window)

    schema = "row_key binary, start int, size int, anchor int, key long, digest binary"
    occurrences = frames.stored(
        frames.map_batches(texts, locate_in_partition, schema), "places"
    )
    shared_keys = frames.stored(
        occurrences.groupBy("key").count().filter("count > 1"), "keys"
    )
    if frames.is_broadcastable(shared_keys):
        matched = occurrences.join(
            broadcast(shared_keys.select("key")), "key", "left_semi"
        )
    else:
        matched = skew.salted_lookup_join(
            occurrences, shared_keys.select("key"), "key", "left_semi", shared_keys
        )
    return frames.stored(matched, "places")


def _locate_segments(batch: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    data, offsets = ragged.get_string_buffers(batch["text"])
    content = memoryview(data)
    anchor_size = anchors.anchor_size(window)
    for segments in anchors.split_into_segments(data, offsets, window):
        anchor_bytes = (
            content[start : start + anchor_size] for start in segments.anchors.tolist()
        )
        keys = (xxh64_intdigest(anchor, frames.HASH_SEED) for anchor in anchor_bytes)
        bounds = zip(segments.begins.tolist(), segments.ends.tolist())
        digests = (
            md5(content[begin:end], usedforsecurity=False).digest()
            for begin, end in bounds
        )
        yield pa.record_batch(
            {
                "row_key": batch["row_key"].take(segments.rows),
                "start": (segments.begins - offsets[segments.rows]).astype(np.int32),
                "size": (segments.ends - segments.begins).astype(np.int32),
                "anchor": (segments.anchors - segments.begins).astype(np.int32),
                "key": np.fromiter(keys, np.uint64).view(np.int64),
                "digest": pa.array(digests, pa.binary()),
            }
        )


def _filter_candidate_segments(segments: DataFrame, window: int) -> DataFrame:
    """Keep distinct segments whose key occurs at least twice, flagging hot keys as ``crowded``."""
    segments = frames.stored(segments, "kinds")
    is_hot_key = count("*") * 2 * window > MERGE_SYMBOLS
    keys = segments.groupBy("key").agg(
        F.sum("weight").alias("total"), is_hot_key.alias("crowded")
    )
    keys = frames.stored(keys.filter("total > 1").drop("total"), "keys")
    return frames.stored(skew.salted_lookup_join(segments, keys, "key"), "kinds")


def _fetch_segment_bytes(
    candidates: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Extract the bytes of each distinct segment from one text that contains it.

    Only compact metadata arrays are joined to the texts. Hashes are recomputed after the join.
    """
    fields = ("start", "size", "weight", "anchor", "crowded")

    def extract_segments(content: Column) -> Column:
        return transform(
            arrays_zip(*fields),
            lambda seg: seg.withField(
                "text", substring(content, seg.start + 1, seg.size)
            ),
        )

    metadata = candidates.groupBy("row_key").agg(
        collect_list(struct(*fields)).alias("wanted")
    )
    metadata = frames.stored(
        metadata.select("row_key", *(f"wanted.{f}" for f in fields)), "wanted"
    )
    joined = texts.join(frames.broadcast_if_small(metadata, size("start")), "row_key")
    segments = joined.select(inline(let(col("text").cast("binary"), extract_segments)))
    anchor_bytes = substring("text", col("anchor") + 1, anchors.anchor_size(window))
    return segments.select(
        *_segment_hashes(anchor_bytes, col("text")),
        "weight",
        "anchor",
        "crowded",
        "text",
    )


def _segment_hashes(anchor_bytes: Column, text: Column) -> tuple[Column, Column]:
    """Compute a segment's ``key`` and ``digest``, matching the hashes in ``_locate_segments``."""
    return xxhash64(anchor_bytes).alias("key"), unhex(F.md5(text)).alias("digest")


def _find_repeated_spans(
    pieces: DataFrame, candidates: DataFrame, window: int, slack: int
) -> DataFrame:
    """Return the repeated spans in distinct segments as ``digest, begin, end``.

    Windows that share a key contain their anchor at up to ``slack`` different offsets.
    """
    if slack == 1 or candidates.filter("crowded").isEmpty():
        return frames.stored(_merge_transforms(pieces, window), "found")
    slack = -(-slack // _SPLIT_WAYS)
    subsegments = frames.stored(
        _split_by_anchor_offset(pieces.filter("crowded"), window, slack), "parts"
    )
    deduped = subsegments.groupBy("key", "digest", "anchor", "text").agg(
        F.sum("weight").alias("weight")
    )
    deduped = _filter_candidate_segments(deduped, window)
    subsegment_spans = skew.salted_lookup_join(
        subsegments.select("digest", "parent", "start"),
        _find_repeated_spans(deduped, deduped, window, slack),
        "digest",
    )
    parent_bounds = (col("start") + col(field) for field in ("begin", "end"))
    spans = _merge_transforms(pieces.filter("not crowded"), window)
    return frames.stored(
        spans.union(subsegment_spans.select("parent", *parent_bounds)), "found"
    )


def _split_by_anchor_offset(pieces: DataFrame, window: int, slack: int) -> DataFrame:
    """Split segments into buckets of ``slack`` anchor offsets, keyed by their extended anchor.

    Identical windows have their anchor at the same offset, so they still get the same key.
    """
    anchor = col("anchor")
    bucket_start = col("cell") * slack
    last_anchor = anchor - (length("text") - window)
    buckets = sequence((last_anchor / slack).cast("int"), (anchor / slack).cast("int"))
    max_offset = least(bucket_start + slack - 1, anchor)
    min_offset = greatest(bucket_start, last_anchor)
    text = substring("text", anchor - max_offset + 1, max_offset - min_offset + window)
    anchor_bytes = substring("text", anchor - bucket_start + 1, window - slack + 1)
    return pieces.withColumn("cell", explode(buckets)).select(
        col("digest").alias("parent"),
        (anchor - max_offset).alias("start"),
        *_segment_hashes(anchor_bytes, text),
        "weight",
        max_offset.alias("anchor"),
        text.alias("text"),
    )


def _merge_transforms(pieces: DataFrame, window: int) -> DataFrame:
    def find_repeats(batches):
        return (
            _find_spans_in_batch(batch, window) for batch in _rebatch_by_key(batches)
        )

    partitioned = pieces.select("key", "digest", "weight", "text")
    partitioned = partitioned.repartition(
        get_shuffle_partitions(pieces.sparkSession), "key"
    )
    schema = "digest binary, begin int, end int"
    return frames.map_batches(
        partitioned.sortWithinPartitions("key"), find_repeats, schema
    )


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch key-sorted rows to about ``MERGE_SYMBOLS`` symbols each, never splitting a key."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        bounds = np.append(
            np.flatnonzero(ragged.run_starts(rows["key"].to_numpy())), len(rows)
        )
        sizes = np.add.reduceat(
            pc.binary_length(rows["text"]).to_numpy() + 1, bounds[:-1]
        )
        key_slices = ragged.slices_within_budget(sizes, MERGE_SYMBOLS)
        *complete, last = (
            rows[bounds[keys.start] : bounds[keys.stop]] for keys in key_slices
        )
        yield from complete
        pending = [last]
    yield from pending


def _find_spans_in_batch(pieces: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, offsets = ragged.get_string_buffers(pieces["text"])
    text = np.insert(data.astype(np.uint16) + 1, offsets[1:], bwt.END)
    offsets = offsets + np.arange(len(offsets))
    segment_indices = ragged.parent_indices(np.diff(offsets))
    shards = ragged.slices_within_budget(np.diff(offsets), SHARD_SYMBOLS)
    shard_starts = [offsets[shard.start] for shard in shards]
    transforms = [bwt.transform(shard) for shard in np.split(text, shard_starts[1:])]

    merged = bwt.merge(transforms, window)
    positions = [
        start + shard.positions for start, shard in zip(shard_starts, transforms)
    ]
    positions = np.concatenate(positions)[merged.rows]
    interval_ids = np.cumsum(merged.common < window)
    counts = np.bincount(
        interval_ids, pieces["weight"].to_numpy()[segment_indices[positions]]
    )

    is_repeated = np.zeros(len(text), bool)
    is_repeated[positions] = counts[interval_ids] > 1
    is_repeated &= np.arange(len(text)) + window < offsets[segment_indices + 1]
    begins, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    rows = segment_indices[begins]
    return pa.record_batch(
        {
            "digest": pieces["digest"].take(rows),
            "begin": (begins - offsets[rows]).astype(np.int32),
            "end": (stops - 1 + window - offsets[rows]).astype(np.int32),
        }
    )
