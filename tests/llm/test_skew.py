import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from isohyet.llm import skew
from tests.support import assert_rows, frame


@pytest.fixture(autouse=True)
def shuffled_joins(settings, monkeypatch):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)


def make_skewed_df(spark, num_rows: int, value_col: str):
    """Build a DataFrame where a third of the keys are 0, one is null and the rest are unique."""
    key = when(col("id") % 3 == 0, 0).when(col("id") > 1, col("id"))
    return spark.range(0, num_rows, 1, 4).select(
        key.alias("key"), col("id").alias(value_col)
    )


def largest_partition_share(df) -> float:
    sizes = df.select(spark_partition_id().alias("task")).toPandas().task.value_counts()
    return sizes.max() / sizes.sum()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_lookup_join_spreads_hot_key_across_partitions(spark, how):
    df = make_skewed_df(spark, 9000, "number")
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    unsalted_df = df.join(lookup_df, "key", how)
    salted_df = skew.salted_lookup_join(df, lookup_df, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert_rows(salted_df, unsalted_df)
    assert (
        largest_partition_share(salted_df)
        < 0.22
        < 0.33
        < largest_partition_share(unsalted_df)
    )


def test_salted_grid_join_emits_each_pair_once_when_both_sides_are_skewed(spark):
    left_df = make_skewed_df(spark, 600, "left")
    right_df = make_skewed_df(spark, 450, "right")
    salted_df = skew.salted_grid_join(left_df, right_df, ["key"])
    assert_rows(salted_df, left_df.join(right_df, "key"))
    assert largest_partition_share(salted_df) < 0.25


def test_salted_joins_handle_binary_keys_duplicates_and_empty_inputs(spark):
    df = frame(spark, "key binary, number int", [(b"\xff", n % 7) for n in range(100)])
    lookup_df = frame(
        spark, "key binary, value int", [(b"\xff", 1), (b"\xff", 2), (None, 3)]
    )
    assert_rows(
        skew.salted_lookup_join(df, lookup_df, "key"), df.join(lookup_df, "key")
    )
    assert skew.salted_lookup_join(df, lookup_df.limit(0), "key", "left").count() == 100
    assert skew.salted_grid_join(df.limit(0), lookup_df, ["key"]).count() == 0
