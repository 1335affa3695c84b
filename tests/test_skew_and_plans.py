"""Tests for cluster scalability: physical plan structure and task balance under key skew."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc,
    row_number,
    spark_partition_id,
    upper,
    when,
)

from isohyet.operators import running, volume
from isohyet.operators.joins import join_stations
from isohyet.plans import archive_sql, ingest_sql, study_area_sql
from isohyet.plans.catalog import QUERIES
from tests.support import assert_matches_sql, assert_rows, physical_plan


@pytest.fixture
def no_broadcast(settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")


def largest_group_share(df, group_col) -> float:
    sizes = [row["count"] for row in df.groupBy(group_col).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("enrich_with_stations", 0),
        ("observations_in_area", 0),
        ("split_random", 0),
        ("unpack_request_batches", 0),
        ("pivot_elements", 1),
        ("feature_table", 1),
        ("rolling_calendar_days", 1),
        ("label_lasting_events", 1),
        ("consecutive_day_spells", 1),
        ("quality_metrics", 2),
        ("value_histogram", 2),
    ],
)
def test_number_of_shuffles(spark, small_data_dir, name, shuffles):
    plan = physical_plan(QUERIES[name](spark, small_data_dir))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", ["feature_table", "rolling_calendar_days"])
def test_all_windows_share_one_sort(spark, small_data_dir, name):
    plan = physical_plan(QUERIES[name](spark, small_data_dir))
    assert (plan.count("Window ["), plan.count("Sort [")) == (1, 1)


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_data_dir, settings
):
    settings("spark.sql.maxMetadataStringLength", "1000")
    plan = physical_plan(QUERIES["tmax_by_region"](spark, small_data_dir))
    assert (
        "EqualTo(element,TMAX)" in plan and "GreaterThanOrEqual(latitude,-35.0)" in plan
    )
    assert "ReadSchema: struct<station_id:string,element:string,value:int>" in plan


def test_year_range_filter_prunes_partitions(spark, small_data_dir):
    plan = physical_plan(QUERIES["scan_processed_years"](spark, small_data_dir))
    assert re.search(r"PartitionFilters: \[.*year#\d+ >= 2023.*year#\d+ <= 2024", plan)


@pytest.mark.parametrize(
    "name", ["pivot_elements", "monthly_volume_stats", "station_gaps", "tmax_trend"]
)
def test_each_date_is_parsed_once(spark, small_data_dir, name):
    assert (
        physical_plan(QUERIES[name](spark, small_data_dir)).count("octet_length") == 1
    )


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("enrich_with_stations", archive_sql.ENRICH_WITH_STATIONS),
        ("temperature_outliers", archive_sql.TEMPERATURE_OUTLIERS),
        ("observations_in_area", study_area_sql.OBSERVATIONS_IN_AREA),
        ("refresh_features", ingest_sql.REFRESH_FEATURES),
    ],
    ids=lambda value: value if value in QUERIES else "",
)
def test_stations_too_large_to_broadcast(spark, odd_dir, no_broadcast, name, sql):
    result = QUERIES[name](spark, odd_dir)
    assert "Broadcast" not in physical_plan(result)
    assert_matches_sql(result, odd_dir, sql)


def test_join_distributes_hot_and_null_keys_across_tasks(spark, no_broadcast, settings):
    settings("spark.sql.adaptive.enabled", "false")
    row_id = col("id")
    station_id = when(row_id % 3 == 0, "busy").when(
        row_id % 3 == 1, row_id.cast("string")
    )
    readings = spark.range(0, 60_000, 1, 16).select(station_id.alias("station_id"))
    stations = readings.distinct().dropna().withColumn("name", upper("station_id"))

    joined = join_stations(readings, stations).withColumn("task", spark_partition_id())
    assert tuple(joined.agg(count("*"), count("name")).first()) == (60_000, 40_000)
    assert largest_group_share(joined, "task") < 0.3


def test_ranking_distributes_tied_elements_across_tasks(spark):
    element = when(col("id") % 3 == 0, "TMAX").when(col("id") > 1, F.hex("id"))
    readings = spark.range(6000).select(element.alias("element"))
    counts = readings.groupBy("element").count()
    order = [desc("count"), asc_nulls_first("element")]
    assert (
        largest_group_share(running.with_range_buckets(counts, order), running.BUCKET)
        < 0.2
    )

    result = volume.element_counts(readings)
    bucket_window_pattern = rf"windowspecdefinition\({running.BUCKET}#\d+, row_count"
    assert re.search(bucket_window_pattern, physical_plan(result))
    assert_rows(result, counts.select(row_number().over(Window.orderBy(*order)), "*"))


def test_bucketed_running_totals_match_single_window(spark):
    row_id = col("id")
    skewed_score = when(row_id % 10 > 0, 0.5 + row_id * 1e-13).otherwise(
        row_id % 7 - 3.0
    )
    df = spark.range(5000).withColumns(
        {"kind": row_id % 50 == 1, "score": skewed_score}
    )
    bucketed = running.with_quantile_buckets(df, "score")
    assert largest_group_share(bucketed, running.BUCKET) < 0.06

    window = Window.partitionBy("kind")
    totals = running.with_running_totals(
        bucketed, ["kind"], ["score", "id"], {"sum": row_id}
    )
    running_sum = F.sum(row_id).over(window.orderBy("score", "id"))
    total = F.sum(row_id).over(window)
    assert_rows(
        totals.select("id", "sum", "sum_total"), df.select("id", running_sum, total)
    )
