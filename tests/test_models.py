"""Tests for classifier training, validation on held-out data, saving and loading."""

import json
import threading
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import array, col, desc, expr, lit, when
from isohyet.models.binning import feature_grids, snap_to_grids
from isohyet.models.classifier import BalanceStrategy, Trainer
from isohyet.models.learners import BoostedTrees, Forest, chain_order
from isohyet.models.loss_curve import loss_curve
from isohyet.operators.events import COLD_FIRST
from isohyet.operators.examples import (
    class_sizes,
    filter_split,
    split_random,
    stratified_sample,
    with_class_weights,
)
from isohyet.operators.scaling import SCALED_VECTOR
from isohyet.plans import inputs, scoring, training
from isohyet.schemas import FEATURES
from tests.predictions import (
    assert_halves_baseline_error,
    check_predictions,
    class_recalls,
)
from tests.support import assert_rows, frame, physical_plan

SMALL_FOREST = Trainer(Forest(trees=5))
SMALL_BOOSTER = Trainer(BoostedTrees(rounds=2), BalanceStrategy.WEIGHTS)


def probabilities(model, examples):
    return model.score(examples).select("example_id", "probability")


def test_random_forest_halves_baseline_error(spark, data_dir):
    assert_halves_baseline_error(
        check_predictions(training.train_random_forest(spark, data_dir))
    )


def test_boosted_trees_accuracy_and_loss_curve(spark, data_dir):
    examples = split_random(inputs.examples(spark, data_dir))
    train_df = filter_split(examples, "train")
    examples = with_class_weights(examples, class_sizes(train_df))
    model = Trainer(BoostedTrees(), BalanceStrategy.WEIGHTS).fit(train_df)
    scored = model.score(examples).toPandas()
    is_test = scored.split == "test"
    assert_halves_baseline_error(scored[is_test])
    assert class_recalls(scored[is_test]).mean() >= 0.95

    curve = loss_curve(model, examples, 100).toPandas().set_index("round").sort_index()
    assert list(curve.index) == list(range(1, 101)) and set(curve.usable_rows) == {
        len(scored)
    }
    for losses in (curve.train_loss, curve.test_loss):
        assert losses[1] > losses[10] > losses[100] > 0 and losses[100] < 0.1
    final_losses = -np.log([row.probability[row.label] for row in scored.itertuples()])
    assert curve.test_loss[100] == pytest.approx(final_losses[is_test].mean())
    weighted_train_loss = np.average(
        final_losses[~is_test], weights=scored.weight[~is_test]
    )
    assert curve.train_loss[100] == pytest.approx(weighted_train_loss)

    round_3_scored = check_predictions(
        training.train_boosted_trees(spark, data_dir, BoostedTrees(3))
    )
    true_class_probs = round_3_scored.iloc[:, -5:].to_numpy()[
        np.arange(len(round_3_scored)), round_3_scored.label
    ]
    assert curve.test_loss[3] == pytest.approx(-np.log(true_class_probs).mean())


def test_values_snap_to_nearest_point_of_class_aware_grid(spark):
    values = np.random.default_rng(5).normal(size=(500, 2)) * [1, 0]
    labels = (values[:, 0] > 1.234).astype(int)
    df = frame(
        spark,
        "label int, features array<double>",
        zip(labels.tolist(), values.tolist()),
    )
    df = df.withColumn(SCALED_VECTOR, array_to_vector("features"))

    grid, constant_grid = grids = feature_grids(df, [0, 1], bins=16)[0]
    assert constant_grid == [0] and len(grid) <= 16
    assert (
        grid.index(values[labels == 1, 0].min())
        == grid.index(values[labels == 0, 0].max()) + 1
    )
    for _, (value, _), snapped in snap_to_grids(df, grids).collect():
        assert list(snapped) == [min(grid, key=lambda point: abs(point - value)), 0]


@pytest.mark.parametrize("order", ["id", "hash(id)"])
def test_feature_grid_is_computed_from_all_rows(spark, order):
    num_rows, num_steps = 200_000, 126
    df = spark.range(num_rows).orderBy(expr(order)).withColumn("label", lit(0))
    df = df.withColumn(SCALED_VECTOR, array_to_vector(array(col("id").cast("double"))))
    [grid], ranges = feature_grids(df, [0], bins=num_steps + 2)
    assert ranges[0].tolist() == [[0, num_rows - 1]]
    np.testing.assert_allclose(
        grid, np.linspace(0, num_rows, num_steps + 1), atol=num_rows / num_steps / 19
    )


def test_max_fit_rows_downsamples_only_majority_class(spark, data_dir):
    examples = inputs.examples(spark, data_dir)
    sizes = class_sizes(examples)
    max_rows = sum(sizes.values()) - sizes[0] + 500
    sampled_sizes = class_sizes(stratified_sample(examples, sizes, max_rows))
    assert sampled_sizes == sizes | {0: pytest.approx(500, abs=70)}
    model = Trainer(Forest(trees=20), max_fit_rows=max_rows).fit(examples)
    assert_halves_baseline_error(model.score(examples).toPandas())
    assert list(model.scaler.mean) != list(SMALL_FOREST.fit(examples).scaler.mean)


def test_overlapping_classes_are_chained_by_size():
    class_bounds = {0: (0, 5), 1: (4, 9), 2: (1, 2), 3: (3, 6)}
    ranges = {label: np.array([bounds]) for label, bounds in class_bounds.items()}
    assert chain_order(ranges, {0: 90, 1: 5, 2: 1, 3: 7}) == [0, 2, 3, 1]


def test_event_detector(spark, data_dir):
    scored = training.train_event_detector(spark, data_dir).toPandas()
    assert (
        set(scored.label) == {0, 1}
        and (scored.prediction == (scored.p_event > 0.5)).all()
    )
    test_pdf = scored[scored.split == "test"]
    event_scores, normal_scores = (
        test_pdf.p_event[test_pdf.label == label].to_numpy() for label in (1, 0)
    )
    assert (event_scores[:, None] > normal_scores).mean() >= 0.98 and class_recalls(
        test_pdf
    ).min() >= 0.95


def test_cross_validation(spark, data_dir):
    folds = training.cross_validate_stratified(spark, data_dir).toPandas()
    class_counts = np.stack(folds.class_rows)
    assert (
        list(folds.fold) == [1, 2, 3, 4, 5]
        and (folds.usable_rows == class_counts.sum()).all()
    )
    assert list(class_counts.sum(axis=0)) == list(
        class_sizes(inputs.examples(spark, data_dir)).values()
    )
    assert np.ptp(class_counts, axis=0).max() <= 1 and folds.f1.min() >= 0.9
    assert folds.mean_f1[0] == pytest.approx(folds.f1.mean())
    assert folds.std_f1[0] == pytest.approx(folds.f1.std(ddof=0))


def test_label_defining_features_rank_high_in_importance(spark, data_dir):
    top = training.top_feature_importances(spark, data_dir).toPandas()
    assert (
        list(top["rank"]) == list(range(1, 21))
        and top.importance.is_monotonic_decreasing
    )
    assert (
        {"prcp", "tmax", "tmin", "prcp_rolling_30d_sum"}
        <= set(top.feature[:8])
        < set(FEATURES)
    )
    assert 20 / 34 <= top.importance.sum() <= 1 + 1e-9


@pytest.mark.parametrize(
    "trainer", [SMALL_FOREST, SMALL_BOOSTER], ids=["forest", "boosted"]
)
def test_fit_is_independent_of_row_order(spark, small_data_dir, trainer):
    examples = inputs.examples(spark, small_data_dir)
    shuffled = examples.orderBy(desc("example_id")).repartition(5)
    model = trainer.fit(examples)
    shuffled_model = trainer.fit(shuffled)
    assert_rows(probabilities(model, examples), probabilities(shuffled_model, examples))


def test_smote_falls_back_to_weights_for_single_example_class(spark, odd_dir):
    examples = inputs.examples(spark, odd_dir)
    assert class_sizes(examples)[3] == 1
    model = Trainer(BoostedTrees(rounds=2), BalanceStrategy.SMOTE).fit(examples)
    assert model.score(examples.where("label = 3")).first().prediction == 3


def test_bundle_roundtrip(spark, odd_dir):
    result = training.model_bundle_roundtrip(spark, odd_dir).toPandas()
    assert (
        len(result) == inputs.examples(spark, odd_dir).count()
        and result.same_answer.all()
    )
    assert (result.fitted_prediction == result.loaded_prediction).all()
    assert set(result.n_features) == {34} and result.model_version.nunique() == 1


def test_scoring_without_validation_scores_every_request(spark, odd_dir):
    scored = scoring.score_batch(spark, odd_dir)
    aligned = scoring.align_features(spark, odd_dir)
    assert_rows(*(df.select("request_id", "filled_count") for df in (scored, aligned)))
    np.testing.assert_allclose(scored.toPandas().iloc[:, -5:].sum(axis=1), 1)


def test_training_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(ValueError, match="no usable examples"):
        training.train_random_forest(spark, empty_dir)


def make_threshold_dataset(spark):
    return spark.range(2000).selectExpr(
        "id AS example_id",
        "int(id % 50 > 44) AS label",
        "array(double(id % 7), double(id % 50)) AS features",
    )


def test_boosting_separable_class_on_reduced_data_matches_full_fit(spark):
    columns = {
        "weight": col("label") * 8 + 1.0,
        SCALED_VECTOR: array_to_vector("features"),
    }
    df = make_threshold_dataset(spark).withColumns(columns)
    fit_patch = mock.patch.object(
        GBTClassifier, "fit", autospec=True, side_effect=GBTClassifier.fit
    )
    with fit_patch as fit_spy:
        [stage] = BoostedTrees(rounds=4).fit(df, {0: 1800, 1: 200}).stages
    estimator, reduced_df = fit_spy.call_args.args
    assert reduced_df.count() == 4

    def predict_probabilities(model):
        probability = vector_to_array(model.getProbabilityCol())
        return model.transform(df).select("example_id", probability)

    assert_rows(predict_probabilities(stage), predict_probabilities(estimator.fit(df)))


@pytest.mark.parametrize("order", ["example_id", "hash(example_id)"])
def test_oversampled_separable_classes_are_not_checkpointed(spark, order):
    examples = make_threshold_dataset(spark).orderBy(expr(order))
    df_class = type(examples)
    with mock.patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as checkpoint_spy:
        model = Trainer(BoostedTrees(rounds=2), BalanceStrategy.SMOTE).fit(examples)
    assert max(call.args[0].count() for call in checkpoint_spy.call_args_list) == 200
    assert model.score(examples).where("label <> prediction").isEmpty()


@pytest.mark.parametrize("label", ["int(pmod(hash(id), 3) + id % 50 DIV 45)", "2"])
def test_vectorized_forest_scoring_matches_row_wise_scoring(spark, settings, label):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    examples = spark.range(2000).selectExpr(
        "id AS example_id",
        f"{label} AS label",
        "array(sin(id), 7, id % 50, id % 3) AS features",
    )
    model = Trainer(Forest(trees=9, depth=7)).fit(examples.where("example_id % 2 = 0"))
    non_finite = array(*map(lit, (np.inf, np.inf, np.nan, -np.inf)))
    df = examples.withColumn(
        "features", when(col("example_id") == 1, non_finite).otherwise(col("features"))
    )
    vectorized_df = model.score(df, in_bulk=True)
    row_wise_df = model.score(df)
    assert physical_plan(vectorized_df).count("ArrowEvalPython") == 1
    assert vectorized_df.dtypes == row_wise_df.dtypes
    actual, expected = (
        sorted(x.drop("features").collect()) for x in (vectorized_df, row_wise_df)
    )
    assert actual == expected


def test_snap_to_grids_is_vectorized_and_rounds_ties_down(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    values = [-np.inf, -3.0, 0.0, 5e-324, 1.0, 2.5, 2.6, np.inf, np.nan]
    df = frame(spark, "features array<double>", [([value, value],) for value in values])
    df = df.coalesce(1).select(array_to_vector("features").alias(SCALED_VECTOR))
    snapped = snap_to_grids(df, [[-1.0, 1.0, 4.0], [7.0]])

    plan = physical_plan(snapped)
    assert plan.count("ArrowEvalPython") == 1 and "lambdafunction" not in plan
    expected = [[point, 7] for point in (-1, -1, -1, 1, 1, 1, 4, 4, 4)]
    assert [list(vector) for [vector] in snapped.collect()] == expected


def test_boosted_fit_collects_class_ranges_once(spark):
    columns = {"weight": lit(1.0), SCALED_VECTOR: array_to_vector("features")}
    df = make_threshold_dataset(spark).withColumns(
        columns | {"label": expr("int(example_id % 2)")}
    )
    df_class = type(df)
    with mock.patch.object(
        df_class, "collect", autospec=True, side_effect=df_class.collect
    ) as collect_spy:
        BoostedTrees(rounds=1).fit(df, {0: 1000, 1: 1000})
    assert (
        sum(
            "min(" in physical_plan(call.args[0]) for call in collect_spy.call_args_list
        )
        == 1
    )
