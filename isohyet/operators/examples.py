"""Select, split and weight training examples.

An example has a unique ``example_id`` of any sortable type, a ``label`` and a ``features`` array.
Random values depend only on the id and seed, so they are stable across repartitioning and retries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    forall,
    get,
    isnan,
    lit,
    when,
)

from isohyet.functions.classes import CLASS_COUNT, class_name
from isohyet.functions.randomness import SEED, uniform
from isohyet.operators.running import with_running_rank, with_uniform_buckets
from isohyet.operators.tallies import compute_value_distribution
from isohyet.schemas import DAY_KEY, FEATURES

TEST_FRACTION = 0.2
FOLDS = 5

ClassSizes = Mapping[int, int]


def drop_incomplete_rows(
    df: DataFrame, feature_cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Drop rows in which any feature is null or NaN.

    With ``dropna``, whole-stage codegen would fuse the scan and downstream operators into one
    method, too large with this many columns for timely JIT compilation. A lambda prevents that.
    """
    return df.filter(forall(feature_array(feature_cols), lambda value: ~isnan(value)))


def usable_rows(
    labelled: DataFrame, feature_cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Return rows with complete features and a valid ``extreme_event`` class."""
    has_valid_label = col("extreme_event").between(0, CLASS_COUNT - 1)
    return drop_incomplete_rows(labelled.filter(has_valid_label), feature_cols)


def feature_array(feature_cols: Sequence[str] = FEATURES) -> Column:
    """Assemble the features into an array of doubles, replacing nulls with NaN.

    Spark may score a row before filtering it out, and MLlib fails on nulls.
    """
    values = (
        coalesce(col(name).cast("double"), lit(float("nan"))) for name in feature_cols
    )
    return array(*values).cast("array<double>")


def to_examples(
    labelled: DataFrame, feature_cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Convert the usable rows of a labelled table to examples, preserving non-feature columns.

    If the ``example_id`` column is missing, it is derived from the station and date.
    """
    examples = usable_rows(labelled, feature_cols)
    if "example_id" not in examples.columns:
        examples = examples.withColumn("example_id", concat_ws("/", *DAY_KEY))
    return (
        examples.withColumnRenamed("extreme_event", "label")
        .withColumn("features", feature_array(feature_cols))
        .drop(*feature_cols)
    )


def class_sizes(examples: DataFrame) -> dict[int, int]:
    """Count the examples in each non-empty class, ordered by label."""
    return dict(sorted(examples.groupBy("label").count().collect()))


def lookup_by_label(values: Mapping[int, float]) -> Column:
    """Look up each row's ``label`` in ``values``, using 0 for classes without an entry."""
    return get(lit([values.get(label, 0) for label in range(CLASS_COUNT)]), "label")


def class_distribution(labelled: DataFrame) -> DataFrame:
    """Return row counts and percentages per ``extreme_event``. Unlabelled rows form one group."""
    name_col = class_name(col("extreme_event")).alias("class_name")
    counts = compute_value_distribution(labelled, "extreme_event")
    return counts.select("extreme_event", name_col, "row_count", "percentage")


def with_class_weights(
    examples: DataFrame, sizes: ClassSizes | None = None
) -> DataFrame:
    """Add a balanced class ``weight``: class totals are equal and the mean over all rows is 1."""
    sizes = sizes or class_sizes(examples)
    total = sum(sizes.values())
    weights = {label: total / (len(sizes) * size) for label, size in sizes.items()}
    return examples.withColumn("weight", lookup_by_label(weights).cast("double"))


def stratified_sample(
    examples: DataFrame, sizes: ClassSizes, num_rows: int, seed: int = SEED
) -> DataFrame:
    """Sample about ``num_rows`` examples, allocated equally across classes.

    Any quota that a small class cannot fill is reallocated to the larger classes.
    """
    fractions = {}
    for index, label in enumerate(sorted(sizes, key=sizes.get)):
        quota = min(sizes[label], num_rows / (len(sizes) - index))
        fractions[label], num_rows = quota / sizes[label], num_rows - quota
    return examples.filter(
        uniform("sample", seed, "example_id") < lookup_by_label(fractions)
    )


def filter_split(examples: DataFrame, split: str) -> DataFrame:
    return examples.filter(col("split") == split)


def _split_name(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train")


def split_random(
    examples: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``: 'test' with probability ``test_share``, else 'train'. Needs no shuffle."""
    return examples.withColumn(
        "split", _split_name(uniform("split", seed, "example_id") < test_share)
    )


def with_random_rank(examples: DataFrame, purpose: str, seed: int = SEED) -> DataFrame:
    """Add a random ``rank`` within each class, and the class size as ``rank_total``."""
    sort_key = uniform(purpose, seed, "example_id")
    return with_running_rank(
        with_uniform_buckets(examples, sort_key), ["label"], [sort_key, "example_id"]
    )


def split_stratified(
    examples: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``, assigning ``test_share`` of each class to 'test', exact to the nearest row."""
    is_test = col("rank") <= F.round(col("rank_total") * test_share)
    ranked = with_random_rank(examples, "split", seed)
    return ranked.select(*examples.columns, _split_name(is_test).alias("split"))


def assign_folds(
    examples: DataFrame, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a 1-based stratified ``fold``. Within a class, fold sizes differ by at most one row."""
    fold = (col("rank") + col("label")) % folds + 1
    ranked = with_random_rank(examples, "fold", seed)
    return ranked.select(*examples.columns, fold.cast("int").alias("fold"))
