"""Tests for the number of rows shuffled and the number of rows per task."""

from contextlib import contextmanager

import pytest
from pyspark.sql.functions import spark_partition_id

from isohyet.jobs import delivery
from isohyet.operators import cleaning, quality, shuffles
from tests.support import assert_rows, day, frame

STATIONS, DAYS = 200, 50


@pytest.fixture
def archive(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    dates = [f"{day(number):%Y%m%d}" for number in range(1, DAYS + 1)]
    rows = [
        (f"S{number}", date, "TMAX", 100)
        for number in range(STATIONS)
        for date in dates
    ]
    return frame(spark, "observations", rows)


@contextmanager
def shuffled_rows(spark):
    """Yield a list that is populated on exit with each stage's shuffle write record count."""
    context = spark.sparkContext._jsc.sc()
    shuffle_counts = []
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    yield shuffle_counts
    context.listenerBus().waitUntilEmpty()
    job_ids = set(tracker.getJobIdsForGroup()) - previous_job_ids
    store = context.statusStore()
    for stage in {
        stage for job in job_ids for stage in tracker.getJobInfo(job).stageIds
    }:
        # Long sessions evict skipped stages, which write nothing. Every executed stage must count.
        if (info := tracker.getStageInfo(stage)) and info.numCompletedTasks:
            shuffle_counts.append(store.lastStageAttempt(stage).shuffleWriteRecords())
    assert len(shuffle_counts) >= sum(
        store.job(job).numCompletedStages() for job in job_ids
    )


@pytest.mark.parametrize("words", [1, shuffles.SIEVE_WORDS])
def test_key_bitmap_split_preserves_rows_without_false_negatives(
    spark, monkeypatch, words
):
    monkeypatch.setattr(shuffles, "SIEVE_WORDS", words)
    df = frame(spark, "key long", [(key,) for key in [None, 7, *range(500)]])
    lookup_keys = [None, *range(0, 500, 7)]
    candidate_df, unmatched_df = shuffles.split_by_key_bitmap(
        df, frame(spark, "key int", [(key,) for key in lookup_keys]), ["key"]
    )
    assert_rows(candidate_df.union(unmatched_df), df)
    assert unmatched_df.count() > 0 and not {
        row.key for row in unmatched_df.collect()
    } & set(lookup_keys)


def test_merge_shuffles_only_delivered_station_months(spark, archive, folder):
    delivery.store_archive(archive, folder)
    delivery_df = frame(spark, "observations", [("S1", "20230105", "TMAX", 7)])
    with shuffled_rows(spark) as shuffle_counts:
        merged = delivery.merge_delivery(delivery_df, folder).collect()
    assert len(merged) == STATIONS * DAYS
    changed = [row for row in merged if row.action != "unchanged"]
    assert_rows(changed, [("S1", day(5), "TMAX", 7, 100, "updated")])
    assert 0 < max(shuffle_counts) <= DAYS


def test_deduplication_scales_partitions_with_row_count(archive, monkeypatch):
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", 250)
    deduplicated = quality.deduplicate(cleaning.clean_readings(archive))
    sizes = [
        row["count"]
        for row in deduplicated.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == STATIONS * DAYS and max(sizes) < 500


def test_hot_key_duplicates_are_reduced_before_shuffle(spark, archive):
    duplicates = spark.range(200_000).selectExpr(
        "string(NULL) AS station_id", "'TMAX' AS element", "int(id + 3) AS value"
    )
    readings = cleaning.clean_readings(
        archive.unionByName(duplicates, allowMissingColumns=True)
    )
    with shuffled_rows(spark) as shuffle_counts:
        deduplicated = quality.deduplicate(readings).collect()
    assert [row.value for row in deduplicated if row.station_id is None] == [3]
    assert max(shuffle_counts) == len(deduplicated) == STATIONS * DAYS + 1


def test_feature_refresh_shuffles_only_delivered_stations(spark, archive, folder):
    stations = frame(spark, "stations", [("S1", 1.0, 2.0)])
    delivery.store_features(archive, stations, folder)
    delivery_df = frame(spark, "observations", [("S1", "20230105", "TMAX", 7)])
    with shuffled_rows(spark) as shuffle_counts:
        assert delivery.refresh_features(delivery_df, stations, folder).count() == 31
    station_months = 2 * STATIONS
    assert 0 < max(shuffle_counts) <= station_months


def test_quality_metrics_shuffle_one_row_per_date_bucket(spark):
    near_epoch_df = spark.range(-640, 640, 1, 2).selectExpr(
        "'A' AS station_id",
        "IF(id < 637, date_from_unix_date(int(floor(id / 2))), NULL) AS date",
        "'TMAX' AS element",
        "1 AS value",
        "'' AS qflag",
    )
    metrics = quality.quality_metrics(cleaning.clean_readings(near_epoch_df))
    with shuffled_rows(spark) as shuffle_counts:
        assert_rows(metrics, [(1280, 0, 3, 0, 0, 640)])
    assert max(shuffle_counts) == 11
