import random
from itertools import combinations

import pytest

from isohyet.llm import frames, jaccard, skew
from isohyet.llm.components import connected_components
from isohyet.llm.jaccard import SimilarityConfig
from tests.llm import naive
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows, frame


def generate_near_duplicates(
    seed, count: int, length: int, vocab_size: int
) -> list[str]:
    """Generate texts by lightly editing earlier ones, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    sequences = [[rng.randrange(vocab_size) for _ in range(length)]]
    while len(sequences) < count:
        words = list(rng.choice(sequences))
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(words))
            inserted = rng.choices(range(vocab_size), k=rng.randint(0, 2))
            words[position : position + rng.randint(0, 2)] = inserted
        sequences.append(words)
    return [" ".join(f"w{word}" for word in words) for words in sequences]


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.6), (2, 1)])
def test_groups_match_brute_force_on_edge_cases(spark, width, threshold):
    texts = [
        text
        for n in range(12)
        for text in generate_near_duplicates(n, 40, 2 + 9 * n, (6, 50, 5000)[n % 3])
    ]
    texts += [
        "TWO\twords ",
        "É",
        "é",
        "y" * 40 + "a",
        "y" * 40 + "b",
        generate_text("long", 39_000),
    ]
    rows = make_edge_case_rows() + list(
        zip(random.Random(1).sample(range(100, 9000), len(texts)), texts)
    )
    actual = jaccard.near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(width, threshold)
    )
    assert_rows(actual, naive.find_near_duplicate_groups(rows, width, threshold))


def test_groups_match_brute_force_when_every_join_is_salted(
    spark, monkeypatch, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 1)
    rows = list(
        enumerate(
            text
            for n in range(4)
            for text in generate_near_duplicates(n, 30, 5 + 15 * n, 30)
        )
    )
    actual = jaccard.near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(2, 0.8)
    )
    assert_rows(actual, naive.find_near_duplicate_groups(rows, 2, 0.8))


def test_similar_pairs_of_representatives_match_brute_force(spark):
    texts = [
        text
        for n in range(4)
        for text in generate_near_duplicates(n, 40, 3 + 20 * n, 30)
    ]
    rows = [*enumerate([*texts, None]), (0, texts[0])]
    shingle_sets = [
        (doc_id, frozenset(naive.shingles(text, 2))) for doc_id, text in rows
    ]
    rep_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets, key=lambda row: -row[0])
        if shingles
    }
    pairs = combinations(sorted(rep_ids, key=rep_ids.get), 2)
    scored_pairs = [(rep_ids[a], rep_ids[b], len(a & b) / len(a | b)) for a, b in pairs]

    actual = jaccard.similar_pairs(documents(spark, rows), SimilarityConfig(2, 0.75))
    assert_rows(actual.links, [pair for pair in scored_pairs if pair[2] >= 0.75])
    assert_rows(
        actual.members,
        [(doc_id, rep_ids[shingles]) for doc_id, shingles in shingle_sets if shingles],
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "b c d e f g h j"),
    ]
    actual = jaccard.near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(1, 0.9)
    )
    assert_rows(actual, [(1, 10, 1), (2, 9, 1), (3, 8, 3)])


def test_comparisons_are_linear_for_large_groups_without_broadcasts(
    spark, monkeypatch, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(frames, "BROADCAST_ENTRIES", -1)
    pair_counts = []
    original_verify = jaccard._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    words = generate_text(1, 150).split()
    near_duplicates = [
        " ".join([*words[: n % 150], f"edit{n}", *words[n % 150 + 1 :]])
        for n in range(2000)
    ]
    # Texts with three edits match the original, but rarely match each other.
    near_duplicates[1:1000] = (
        " ".join(
            f"edit{n}" if i in edit_positions else word for i, word in enumerate(words)
        )
        for n in range(999)
        for edit_positions in [random.Random(n).sample(range(150), 3)]
    )
    texts = [" ".join(words), *near_duplicates[1:]] + [generate_text(2, 150)] * 2000
    actual = jaccard.near_duplicate_groups(documents(spark, enumerate(texts)))
    assert_rows(actual.groupBy("component_id").count(), [(0, 2000), (2000, 2000)])
    assert sum(pair_counts) < 4 * 2000


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    first, second, third = (generate_text(n, 200) for n in range(3))
    expected = [
        (3, first + " more"),
        (5, second, "de"),
        (None, third),
        (8, None),
        (9, None),
        (10, ""),
    ]
    duplicates = [
        (4, first),
        (None, first),
        (5, second, "de"),
        (5, second, "en"),
        (8, None),
    ]
    actual = jaccard.drop_near_duplicates(documents(spark, duplicates + expected))
    assert_rows(actual, documents(spark, expected))


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert jaccard.near_duplicate_groups(empty_df).count() == 0
    assert jaccard.drop_near_duplicates(empty_df).columns == empty_df.columns


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1500)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)
    ]
    actual = dict(
        connected_components(frame(spark, "left long, right long", edges)).collect()
    )
    expected = naive.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual.keys() == expected.keys()
    assert all(actual[node] in expected[node] for node in actual)
    assert all(actual[left] == actual[right] for left, right in edges)
