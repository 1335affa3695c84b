"""Tests for evaluation metrics and reports against known values and MLlib."""

import csv
from pathlib import Path

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql.functions import col
from isohyet.operators import evaluation
from isohyet.sources.tables import read_table
from tests.support import assert_rows, frame

COUNTS_SCHEMA = "model_name string, label int, prediction int, row_count long"
SCORES_SCHEMA = "model_name string, label int, probability array<double>"


@pytest.mark.parametrize(
    ("cells", "accuracy", "precision", "f1", "macro_f1"),
    [
        (
            [(0, 0, 1), (2, 0, 1), (2, 4, 2), (4, 4, 36)],
            *(0.925, 0.8651315789473684, 0.8923423423423424, 0.5465465465465466),
        ),
        (
            [(0, 0, 5580), (1, 1, 596), (2, 2, 323), (2, 0, 1)]
            + [(3, 3, 363), (3, 0, 2), (4, 4, 363), (4, 0, 2)],
            *(
                0.9993084370677732,
                0.9993090561930482,
                0.9993077250715163,
                0.9985024142834729,
            ),
        ),
    ],
)
def test_known_confusion_matrices(spark, cells, accuracy, precision, f1, macro_f1):
    counts = frame(spark, COUNTS_SCHEMA, [("model", *cell) for cell in cells])
    overall = evaluation.classification_metrics(counts).first()
    assert overall[2:] == pytest.approx((accuracy, precision, accuracy, f1), abs=1e-12)
    macro = (
        evaluation.classification_report(counts)
        .filter("class_name = 'macro avg'")
        .first()
    )
    assert macro.f1 == pytest.approx(macro_f1, abs=1e-12)


def test_metrics_match_mllib(spark, odd_dir):
    scores = read_table(spark, odd_dir, "model_scores").filter("model_name = 'coarse'")
    predictions = evaluation.labelled_predictions(scores)
    mllib_input = predictions.withColumn("prediction", col("prediction").cast("double"))
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(mllib_input)
        for name in ("accuracy", "weightedPrecision", "weightedRecall", "f1")
    ]
    assert evaluation.classification_metrics(predictions).first()[2:] == pytest.approx(
        expected
    )


def test_binary_roc_curve_and_auc_with_tied_scores(spark):
    rows = [
        ("m", label, [1 - p, p])
        for label, p in ((0, 0.2), (0, 0.5), (1, 0.5), (1, 0.9))
    ]
    steps = evaluation.roc_steps(frame(spark, SCORES_SCHEMA, rows))
    assert_rows(
        evaluation.roc_curves(steps)
        .filter("class_index = 1")
        .drop("model_name", "class_index"),
        [
            (0, None, 0.0, 0.0),
            (1, 0.9, 0.0, 0.5),
            (2, 0.5, 0.5, 1.0),
            (3, 0.2, 1.0, 1.0),
        ],
    )
    assert_rows(
        evaluation.roc_auc(steps).drop("model_name"),
        [("Normal", 2, 0.875), ("Drought", 2, 0.875), ("weighted avg", 4, 0.875)],
    )
