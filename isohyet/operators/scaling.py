"""Standardize features with a fitted scaler that can be reused on other data."""

from pyspark.ml.feature import StandardScaler, StandardScalerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from isohyet.schemas import FEATURES
from isohyet.session import create_small_dataframe

RAW_VECTOR = "_raw_vector"
SCALED_VECTOR = "_scaled_vector"


def with_vector(df: DataFrame) -> DataFrame:
    """Add an MLlib vector column built from the ``features`` array."""
    return df.withColumn(RAW_VECTOR, array_to_vector("features"))


def fit_scaler(
    examples: DataFrame, feature_count: int = len(FEATURES)
) -> StandardScalerModel:
    """Fit a scaler by computing each feature's mean and sample standard deviation.

    Constant features scale to 0, as do all features if there are fewer than two examples.
    """
    if examples.isEmpty():
        zeros = [[[0.0] * feature_count]]
        examples = create_small_dataframe(
            examples.sparkSession, zeros, "features array<double>"
        )
    scaler = StandardScaler(withMean=True, inputCol=RAW_VECTOR, outputCol=SCALED_VECTOR)
    return scaler.fit(with_vector(examples))


def standardize(examples: DataFrame, scaler: StandardScalerModel) -> DataFrame:
    """Replace ``features`` with their scaled values."""
    scaled = scaler.transform(with_vector(examples))
    features = vector_to_array(SCALED_VECTOR).cast("array<double>")
    return scaled.withColumn("features", features).drop(RAW_VECTOR, SCALED_VECTOR)
