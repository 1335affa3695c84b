"""Tests for splitting, weighting, scaling and oversampling training examples."""

from collections import Counter
from math import sqrt

import numpy as np
import pytest
from pyspark.sql.functions import desc

from isohyet.operators import examples
from isohyet.operators.neighbours import (
    NeighbourSearchConfig,
    _sample_pivots,
    find_same_class_neighbours,
)
from isohyet.operators.oversampling import COPIES_PER_CHUNK, oversample
from isohyet.operators.scaling import fit_scaler, standardize
from isohyet.plans import inputs, training
from tests.support import assert_rows, frame, sorted_rows

EXAMPLE_SCHEMA = "example_id long, label int, features array<double>"


def to_pandas_by_example_id(df):
    return df.toPandas().set_index("example_id").sort_index()


def scaled_matrix(pdf, fitted_on=None):
    points = np.stack(pdf.features)
    fit_points = points if fitted_on is None else np.stack(fitted_on.features)
    std = np.where(
        np.ptp(fit_points, axis=0) > 0, fit_points.std(axis=0, ddof=1), np.inf
    )
    return (points - fit_points.mean(axis=0)) / std


def brute_force_knn_distances(points):
    """Return each point's distances to its nearest neighbours (up to five), excluding itself."""
    return np.array(
        [np.sort(np.linalg.norm(points - point, axis=1))[1:6] for point in points]
    )


def test_random_split_approximates_test_fraction_per_class(spark, tables):
    split = training.split_random(spark, tables).toPandas()
    for _, group in [(None, split), *split.fillna({"label": -99}).groupby("label")]:
        assert (
            abs((group.split == "test").sum() - 0.2 * len(group))
            <= 2.5 * sqrt(len(group)) + 3
        )


def test_stratified_split_has_exact_test_fraction_per_class(spark, tables):
    split = training.split_stratified(spark, tables).toPandas()
    assert sorted(split.example_id) == list(
        to_pandas_by_example_id(inputs.examples(spark, tables)).index
    )
    for _, group in split.groupby("label"):
        assert (group.split == "test").sum() == round(0.2 * len(group))


def test_fold_sizes_differ_by_at_most_one_row_per_class(spark, tables):
    folds = examples.assign_folds(inputs.examples(spark, tables)).toPandas()
    for _, group in folds.groupby("label"):
        sizes = [(group.fold == fold).sum() for fold in range(1, 6)]
        assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(group)


@pytest.mark.parametrize(
    "draw", [examples.split_random, examples.split_stratified, examples.assign_folds]
)
def test_splits_depend_on_seed_not_row_order_or_partitioning(
    spark, small_data_dir, settings, draw
):
    df = inputs.examples(spark, small_data_dir).drop("features")
    baseline = sorted_rows(draw(df))
    settings("spark.sql.shuffle.partitions", "3")
    assert sorted_rows(draw(df.orderBy(desc("example_id")).repartition(5))) == baseline
    assert sorted_rows(draw(df, seed=1)) != baseline


def test_class_weights(spark):
    df = frame(spark, EXAMPLE_SCHEMA, [(i, 0 if i < 8 else 3) for i in range(10)])
    weights = examples.with_class_weights(df).select("label", "weight").distinct()
    assert_rows(weights, [(0, 0.625), (3, 2.5)])


def test_saved_splits_use_scaler_fitted_on_train_split(spark, tables):
    raw = to_pandas_by_example_id(inputs.examples(spark, tables))
    saved = to_pandas_by_example_id(training.sink_training_sets(spark, tables))
    assert list(saved.index) == list(raw.index) and set(saved.split) == {
        "train",
        "test",
    }
    expected = scaled_matrix(raw, fitted_on=raw[saved.split == "train"])
    np.testing.assert_allclose(np.stack(saved.features), expected, atol=1e-9)


def check_neighbours(neighbours, examples_pdf, points, slack):
    neighbours = neighbours.toPandas().sort_values(
        ["example_id", "distance", "neighbour_id"]
    )
    example_idx, neighbour_idx = (
        examples_pdf.index.get_indexer(neighbours[name])
        for name in ("example_id", "neighbour_id")
    )
    assert (example_idx != neighbour_idx).all() and not neighbours.duplicated(
        ["example_id", "neighbour_id"]
    ).any()
    assert (examples_pdf.label.values[example_idx] == neighbours.label).all()
    assert (examples_pdf.label.values[neighbour_idx] == neighbours.label).all()
    assert (neighbours["rank"] == neighbours.groupby("example_id").cumcount() + 1).all()
    expected_distances = np.linalg.norm(
        points[example_idx] - points[neighbour_idx], axis=1
    )
    np.testing.assert_allclose(neighbours.distance, expected_distances, atol=1e-9)
    for label in set(examples_pdf.label) - {0}:
        exact_distances = brute_force_knn_distances(points[examples_pdf.label == label])
        actual = neighbours[neighbours.label == label]
        assert len(actual) == exact_distances.size
        assert actual.distance.sum() <= slack * exact_distances.sum() + 1e-6


def test_neighbours_are_exact_in_small_classes(spark, tables):
    examples_pdf = to_pandas_by_example_id(inputs.examples(spark, tables))
    check_neighbours(
        training.same_class_neighbours(spark, tables),
        examples_pdf,
        scaled_matrix(examples_pdf),
        1,
    )


def test_multi_block_neighbour_search_is_accurate_and_deterministic(
    spark, data_dir, settings
):
    examples_df = inputs.examples(spark, data_dir)
    events = standardize(examples_df, fit_scaler(examples_df)).where("label > 0")
    neighbours = find_same_class_neighbours(events, search=NeighbourSearchConfig(32))
    examples_pdf = to_pandas_by_example_id(examples_df)
    check_neighbours(neighbours, examples_pdf, scaled_matrix(examples_pdf), slack=1.1)

    baseline = sorted_rows(neighbours)
    settings("spark.sql.shuffle.partitions", "3")
    assert (
        sorted_rows(
            find_same_class_neighbours(
                events.repartition(7), search=NeighbourSearchConfig(32)
            )
        )
        == baseline
    )


def test_neighbour_search_handles_many_duplicate_points_with_small_blocks(spark):
    points = np.random.default_rng(3).normal(size=(900, 3))
    points[:600] = points[0]
    labels = [1] * 897 + [2, 2, 3]
    df = frame(spark, EXAMPLE_SCHEMA, list(zip(range(900), labels, points.tolist())))
    check_neighbours(
        find_same_class_neighbours(df, search=NeighbourSearchConfig(64)),
        to_pandas_by_example_id(df),
        points,
        slack=1.1,
    )


def test_more_orderings_reduce_neighbour_distances(spark):
    points = np.random.default_rng(4).normal(size=(600, 4))
    df = frame(spark, EXAMPLE_SCHEMA, list(zip(range(600), [1] * 600, points.tolist())))
    one_ordering_df, six_orderings_df = (
        find_same_class_neighbours(df, search=NeighbourSearchConfig(32, num_orderings))
        for num_orderings in (1, 6)
    )
    assert (
        six_orderings_df.toPandas().distance.sum()
        < 0.95 * one_ordering_df.toPandas().distance.sum()
    )


@pytest.mark.parametrize("partitions", [1, 40])
def test_pivot_sampling_runs_in_one_stage_for_any_partition_count(spark, partitions):
    df = spark.range(0, 50_000, 1, partitions).selectExpr(
        "id AS example_id", "1 AS label", "array(double(id)) AS features"
    )
    sc = spark.sparkContext
    job_group = f"pivots-{partitions}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    pivots = _sample_pivots(df, {1: 50_000}, 1000, seed=1)
    sc.setLocalProperty("spark.jobGroup.id", None)
    [job_id] = sc.statusTracker().getJobIdsForGroup(job_group)
    assert len(sc.statusTracker().getJobInfo(job_id).stageIds) == 1
    assert 900 <= len(pivots[1]) <= 1000


def test_smote_balances_classes_by_interpolating_between_neighbours(spark, tables):
    examples_pdf = to_pandas_by_example_id(inputs.examples(spark, tables))
    oversampled = (
        training.oversample_smote(spark, tables)
        .toPandas()
        .sort_values(["base_id", "copy_no"])
    )
    sizes = Counter(examples_pdf.label)
    majority_size = max(sizes.values())
    assert Counter(oversampled.label) == {
        k: majority_size if n > 1 else 1 for k, n in sizes.items()
    }
    assert (oversampled.copy_no == oversampled.groupby("base_id").cumcount()).all()

    raw = np.stack(examples_pdf.features)
    scaled = scaled_matrix(examples_pdf)
    originals = oversampled[oversampled.copy_no == 0]
    np.testing.assert_array_equal(np.stack(originals.features), raw)
    assert originals.neighbour_id.isna().all() and originals.share.isna().all()

    for label, synthetic in oversampled[oversampled.copy_no > 0].groupby("label"):
        base_idx, neighbour_idx = (
            examples_pdf.index.get_indexer(synthetic[name])
            for name in ("base_id", "neighbour_id")
        )
        assert (base_idx != neighbour_idx).all() and set(
            examples_pdf.label.values[[*base_idx, *neighbour_idx]]
        ) == {label}
        assert (
            synthetic.share.between(0, 1).all()
            and abs(synthetic.share.mean() - 0.5) < 0.15
        )
        interpolated = raw[base_idx] + synthetic.share.values[:, None] * (
            raw[neighbour_idx] - raw[base_idx]
        )
        np.testing.assert_allclose(
            np.stack(synthetic.features), interpolated, atol=1e-9
        )
        kth_distances = brute_force_knn_distances(scaled[examples_pdf.label == label])[
            :, -1
        ]
        max_distances = kth_distances[
            examples_pdf.index[examples_pdf.label == label].get_indexer(
                synthetic.base_id
            )
        ]
        assert (
            np.linalg.norm(scaled[base_idx] - scaled[neighbour_idx], axis=1)
            <= max_distances + 1e-9
        ).all()


def test_oversampling_balances_very_rare_class_deterministically(spark):
    majority_size = 4 * COPIES_PER_CHUNK + 7
    df = frame(
        spark,
        EXAMPLE_SCHEMA,
        [(n, int(n < 2), [float(n)]) for n in range(majority_size + 2)],
    )
    minority_rows = sorted_rows(oversample(df).where("label = 1"))
    assert (
        len(minority_rows) == len({row[:2] for row in minority_rows}) == majority_size
    )
    assert max(copy_no for _, copy_no, *_ in minority_rows) == majority_size // 2
    assert (
        sorted_rows(oversample(df.repartition(3)).where("label = 1")) == minority_rows
    )


@pytest.mark.parametrize(
    "query",
    [
        training.split_stratified,
        training.sink_training_sets,
        training.same_class_neighbours,
        training.oversample_smote,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
