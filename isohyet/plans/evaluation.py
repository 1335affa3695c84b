"""Queries that evaluate and compare the models in the ``model_scores`` table."""

from pyspark.sql import DataFrame, SparkSession

from isohyet.jobs.evaluation import evaluate_models
from isohyet.operators import evaluation
from isohyet.operators.tallies import rank_rows
from isohyet.sources.filesystem import new_scratch_path
from isohyet.sources.tables import read_table


def _read_verified_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.labelled_predictions(read_table(spark, data_dir, "model_scores"))


def classes_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classes that appear as a label or prediction for each model."""
    return evaluation.classes_present(_read_verified_cases(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix, including zero-count cells."""
    return evaluation.confusion_matrix(_read_verified_cases(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy and weighted precision, recall and F1 for each model."""
    return evaluation.classification_metrics(_read_verified_cases(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall, F1 and support per model and class, with their averages."""
    return evaluation.classification_report(_read_verified_cases(spark, data_dir))


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full one-vs-rest ROC curve for each model and class."""
    return evaluation.roc_curves(
        evaluation.roc_steps(_read_verified_cases(spark, data_dir))
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact AUC of each ROC curve and the weighted mean per model."""
    return evaluation.roc_auc(
        evaluation.roc_steps(_read_verified_cases(spark, data_dir))
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's overall metrics, ranked by F1."""
    predictions = _read_verified_cases(spark, data_dir)
    metrics = evaluation.model_performance(
        predictions, evaluation.roc_steps(predictions)
    )
    return rank_rows(metrics, "f1", "model_name")


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each model's JSON report and the CSV comparison, and return the overall metrics."""
    metrics = evaluate_models(
        _read_verified_cases(spark, data_dir), new_scratch_path(spark, "evaluation")
    )
    return metrics.drop("training_time")
