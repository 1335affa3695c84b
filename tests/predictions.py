"""Shared assertions for prediction tables."""

from math import sqrt

import numpy as np

from isohyet.functions.classes import PROBABILITY_COLUMNS


def check_predictions(predictions_df):
    """Validate the probabilities and the test split size, and return the test rows."""
    pdf = predictions_df.toPandas()
    probabilities = pdf[list(PROBABILITY_COLUMNS)].to_numpy()
    assert (probabilities >= 0).all() and (
        pdf.prediction == probabilities.argmax(axis=1)
    ).all()
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    test_pdf = pdf[pdf.split == "test"]
    assert abs(len(test_pdf) - 0.2 * len(pdf)) <= 2 * sqrt(len(pdf)) + 1
    return test_pdf


def assert_halves_baseline_error(test_pdf) -> None:
    """Assert that the model makes at most half as many errors as the majority-class baseline."""
    baseline_errors = len(test_pdf) - test_pdf.label.value_counts().max()
    assert (test_pdf.prediction != test_pdf.label).sum() <= baseline_errors / 2


def class_recalls(test_pdf):
    return (test_pdf.prediction == test_pdf.label).groupby(test_pdf.label).mean()
