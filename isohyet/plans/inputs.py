"""Input datasets and models shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from isohyet.models.bundle import save_bundle
from isohyet.models.classifier import EventModel, Trainer
from isohyet.operators.area import area_stations
from isohyet.operators.cleaning import clean_readings, clean_values
from isohyet.operators.examples import filter_split, split_random, to_examples
from isohyet.sources.filesystem import new_scratch_path
from isohyet.sources.tables import read_table


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_readings(read_table(spark, data_dir, "observations"))


def values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned readings without the date column, to avoid scanning and parsing it."""
    return clean_values(read_table(spark, data_dir, "observations")).drop("date")


def read_study_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_stations(read_table(spark, data_dir, "stations"))


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled_days = read_table(spark, data_dir, "labelled_days")
    return to_examples(labelled_days).select("example_id", "label", "features")


def fit_default_forest(spark: SparkSession, data_dir: str) -> EventModel:
    """Fit the default random forest on the training split of the labelled examples."""
    return Trainer().fit(filter_split(split_random(examples(spark, data_dir)), "train"))


def save_forest_bundle(spark: SparkSession, data_dir: str) -> str:
    """Save the model from ``fit_default_forest`` as a new bundle and return its directory."""
    bundle_dir = new_scratch_path(spark, "bundle")
    save_bundle(spark, fit_default_forest(spark, data_dir), bundle_dir)
    return bundle_dir
