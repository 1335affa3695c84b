import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from isohyet.llm import anchors, bwt, frames, ragged, repeats, skew
from tests.llm import naive
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows

TOKEN_SEQUENCES = st.lists(
    st.lists(st.sampled_from([1, 2, 256]), max_size=25), min_size=1, max_size=4
)


@examples(max_examples=200, deadline=None, database=None)
@given(st.lists(TOKEN_SEQUENCES, min_size=1, max_size=4), st.integers(1, 30))
def test_bwt_merge_matches_full_suffix_sort(shards, depth):
    texts = [
        np.array([s for seq in shard for s in (*seq, bwt.END)], "u2")
        for shard in shards
    ]
    corpus = np.concatenate(texts).tolist()
    offsets = ragged.lengths_to_offsets([len(t) for t in texts])

    def get_suffix(pos):
        end = corpus.index(bwt.END, pos)
        return [*corpus[pos:end], end - len(corpus)]

    transforms = [bwt.transform(text) for text in texts]
    positions = np.concatenate(
        [offset + t.positions for offset, t in zip(offsets, transforms)]
    )
    merged = bwt.merge(transforms, depth)
    prefixes = [get_suffix(pos)[:depth] for pos in positions[merged.rows]]
    assert prefixes == sorted(get_suffix(pos)[:depth] for pos in range(len(corpus)))
    for previous, current, lcp in zip(prefixes, prefixes[1:], merged.common[1:]):
        exact_lcp = len(os.path.commonprefix([previous, current]))
        assert lcp <= exact_lcp <= 2 * lcp and (lcp == depth) == (exact_lcp == depth)

    symbols = np.concatenate([t.symbols for t in transforms])
    corpus_bwt = bwt.transform(np.concatenate(texts))
    assert (
        symbols[bwt.merge(transforms, 26).rows].tolist() == corpus_bwt.symbols.tolist()
    )


@pytest.mark.parametrize("window", [1, 2, 7, 400])
def test_each_window_is_in_exactly_one_segment_with_its_anchor(window, monkeypatch):
    monkeypatch.setattr(anchors, "_RUNS_AT_ONCE", 100)
    lengths = np.array([0, 70_000, 0, window, window - 1, 900, 0])
    data = np.random.default_rng(1).integers(0, 3, lengths.sum(), np.uint8)
    offsets = ragged.lengths_to_offsets(lengths)
    segments = anchors.Segments(
        *np.hstack(list(anchors.split_into_segments(data, offsets, window)))
    )
    starts = ragged.concat_ranges(
        segments.begins, segments.ends - segments.begins - window + 1
    )
    assert (
        starts.tolist()
        == ragged.concat_ranges(offsets[:-1], (lengths - window + 1).clip(0)).tolist()
    )
    assert all(segments.anchors >= segments.ends - window)
    assert all(
        segments.anchors + anchors.anchor_size(window) <= segments.begins + window
    )


def assert_matches_brute_force(spark, rows, window):
    actual_df = repeats.remove_repeats(documents(spark, rows), window)
    assert_rows(actual_df.collect(), naive.remove_duplicate_spans(rows, window))


def test_remove_repeats_matches_brute_force_on_edge_cases(spark):
    shared_text = generate_text("shared", 2000, "fr")
    rng = random.Random(1)
    rows = make_edge_case_rows()
    for n in range(100, 140):
        start = rng.randrange(len(shared_text))
        rows.append(
            (
                n,
                generate_text(n, 80)
                + shared_text[start:][: rng.randint(300, 900)]
                + generate_text(-n, 9),
            )
        )
    for size in (399, 400, 401):
        passage = generate_text(size, 200)[:size]
        rows += [(size, f"<{passage}>"), (-size, f"[{passage}]")]
    repeated = generate_text("twice", 100)
    split_text = generate_text("halves", 100)
    rows += [
        (70, f"{repeated}|{repeated}"),
        (71, split_text),
        (72, split_text[:350]),
        (73, split_text[350:700]),
    ]
    assert_matches_brute_force(
        spark, rows + [(74, "edited " + generate_text("long", 30_000))], 400
    )


@pytest.mark.parametrize("window", [1, 11, 16])
def test_remove_repeats_matches_brute_force_on_binary_alphabet(spark, window):
    rng = random.Random(window)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 40)))) for n in range(200)]
    assert_matches_brute_force(spark, rows, window)


def test_splits_skewed_passage_group_without_broadcast_joins(
    spark, monkeypatch, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(frames, "BROADCAST_ENTRIES", -1)
    monkeypatch.setattr(repeats, "MERGE_SYMBOLS", 4 * 2 * 100)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 2)
    max_group_sizes = []
    original_merge = repeats._merge_transforms

    def merge_spy(df, window):
        max_group_sizes.append(
            df.groupBy("key").count().groupBy().max("count").first()[0] or 0
        )
        return original_merge(df, window)

    monkeypatch.setattr(repeats, "_merge_transforms", merge_spy)
    passage = generate_text("passage", 30)
    rng = random.Random(1)

    def make_context():
        return "".join(rng.choices("abc", k=rng.randint(0, 120)))

    rows = [
        (n, make_context() + passage[: rng.choice([85, 96, 200])] + make_context())
        for n in range(400)
    ]
    assert_matches_brute_force(spark, rows, 100)
    assert len(max_group_sizes) == 4 and max(max_group_sizes) <= 4


def test_remove_repeats_handles_thousands_of_duplicate_rows(spark):
    text = generate_text("copied", 100)
    actual_df = repeats.remove_repeats(
        documents(spark, [(1, text)] * 6000 + [(2, f"{text[:450]}!")])
    )
    assert_rows(
        actual_df.groupBy("doc_id", "kept").count(), [(1, b"", 6000), (2, b"!", 1)]
    )


def test_cut_repeats_preserves_multibyte_characters_and_other_columns(spark):
    shared_text = generate_text("shared", 100)
    unchanged_rows = [(3, None, "en"), (4, " "), (None, generate_text(1, 100))]
    rows = [
        (1, f"one é{shared_text}ä end", "fr"),
        (2, f"two ©{shared_text}ö fin"),
        (5, f" {shared_text}\n"),
    ]
    actual_df = repeats.cut_repeats(documents(spark, rows + unchanged_rows))
    assert_rows(
        actual_df,
        documents(spark, [(1, "one éä end", "fr"), (2, "two ©ö fin"), *unchanged_rows]),
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        repeats.remove_repeats(empty_df).count()
        == repeats.cut_repeats(empty_df).count()
        == 0
    )
