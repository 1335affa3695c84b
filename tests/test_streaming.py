"""Tests that streaming output matches batch output across micro-batches, failures and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from isohyet.jobs.ingest import ingest
from isohyet.jobs.scoring import score_requests
from isohyet.models.scoring import combine_outcomes
from isohyet.operators.joins import join_stations
from isohyet.plans import streams_sql
from isohyet.sources import filesystem, text_files
from isohyet.sources.tables import read_table, stream_table
from isohyet.streaming import alerts, readings
from isohyet.streaming.scoring import start_scoring
from isohyet.streaming.sinks import append_to_table, await_termination
from tests import odd_tables
from tests.stops import inject_failure
from tests.support import (
    NAN,
    append_parquet_file,
    assert_matches_sql,
    assert_rows,
    day,
    frame,
    rows_written,
    write_lines,
)


def split_into_micro_batches(table_name: str, num_batches: int = 3) -> list[list]:
    rows = odd_tables.tables()[table_name]
    random.Random(1).shuffle(rows)
    return [rows[start::num_batches] for start in range(num_batches)]


@pytest.mark.parametrize(
    ("start", "sql", "hidden"),
    [
        (readings.start_monthly_summary, streams_sql.STREAM_MONTHLY_SUMMARY, []),
        (
            readings.start_station_days,
            streams_sql.STREAM_STATION_DAYS,
            ["year", "month"],
        ),
    ],
    ids=["monthly_summary", "station_days"],
)
def test_tables_are_up_to_date_after_each_run(spark, folder, start, sql, hidden):
    def run_and_verify_stream():
        source = stream_table(spark, folder, "observations", batch_bytes=1)
        [table] = await_termination(start(source, f"{folder}/out"))
        assert_matches_sql(table.drop(*hidden), folder, sql)

    first_batch, second_batch, third_batch = split_into_micro_batches("observations")
    append_parquet_file(folder, "observations", first_batch)
    run_and_verify_stream()

    append_parquet_file(folder, "observations", second_batch)
    # Fail after the merged rows are written but before the table or the stream records the commit.
    with inject_failure(filesystem, "write_json", call=2), pytest.raises(
        StreamingQueryException
    ):
        run_and_verify_stream()

    append_parquet_file(folder, "observations", third_batch)
    append_parquet_file(folder, "observations", [])
    run_and_verify_stream()


def test_landed_files_are_ingested_once(spark, odd_dir, folder):
    stations = text_files.parse_station_lines(
        read_table(spark, odd_dir, "station_lines")
    )
    write_lines(f"{folder}/landing/stations.txt", odd_tables.STATION_LINES)
    file_names = ("2021.csv", "resent.csv.gz", "file_year=2023/part-0.txt")
    for name, lines in zip(file_names, split_into_micro_batches("observation_lines")):
        write_lines(f"{folder}/landing/{name}", [line for _, line in lines])
        source = text_files.stream_observation_files(spark, f"{folder}/landing", folder)
        [table] = await_termination(readings.start_ingest(source, stations, folder))
    assert_matches_sql(table, odd_dir, streams_sql.INGEST_STREAM)


def test_stream_reads_one_file_format_per_year(spark, folder):
    def create_stream():
        return text_files.stream_observation_files(spark, f"{folder}/in", folder)

    def run_and_collect_values(stream):
        [table] = await_termination(append_to_table(stream, f"{folder}/t", None))
        return sorted(row.value for row in table.collect())

    write_lines(f"{folder}/in/2021.csv", ["A,20210101,TMAX,1"], landed_at=1000)
    write_lines(
        f"{folder}/in/2021.csv.gz", ["A,20210101,TMAX,1", "A,,TMAX,2"], landed_at=2000
    )
    existing_stream = create_stream()
    write_lines(f"{folder}/in/2022.csv", ["A,20220101,TMAX,3"], landed_at=3000)
    assert run_and_collect_values(existing_stream) == [1, 2, 3]

    write_lines(f"{folder}/in/2022.csv.gz", ["A,20220101,TMAX,3"], landed_at=4000)
    with pytest.raises(StreamingQueryException, match="2022.csv.gz has landed"):
        run_and_collect_values(existing_stream)
    with pytest.raises(ValueError, match="2022.csv.gz supersedes"):
        create_stream()


def test_rewritable_table_cannot_be_streamed(spark, folder):
    write_lines(f"{folder}/in/stations.txt", odd_tables.STATION_LINES)
    write_lines(f"{folder}/in/2021.csv", ["A,20210101,TMAX,1"])
    ingest(spark, [2021], f"{folder}/in", folder)
    with pytest.raises(ValueError, match="cannot be read as a stream"):
        stream_table(spark, folder, "observations")


def test_streaming_join_distributes_hot_key_across_tasks(spark, folder, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.files.maxPartitionBytes", "1m")
    for _ in range(8):
        append_parquet_file(folder, "observations", [("busy",)] * 100)
    stations = frame(spark, "stations", [("busy", 1.0)])
    joined = join_stations(stream_table(spark, folder, "observations"), stations)
    tasks = joined.select("latitude", spark_partition_id().alias("task"))
    [table] = await_termination(append_to_table(tasks, f"{folder}/t", None))
    sizes = table.where("latitude = 1").toPandas().task.value_counts()
    assert sizes.sum() == 800 and sizes.max() <= 400


@pytest.mark.parametrize(
    ("start", "expected"),
    [
        (readings.start_station_days, {"station_days": 1}),
        (
            readings.start_monthly_summary,
            {"stations_seen": 1, "monthly_totals": 1, "monthly_summary": 1},
        ),
    ],
    ids=["station_days", "monthly_summary"],
)
def test_late_reading_writes_one_row_per_table(spark, folder, start, expected):
    for stations in (range(100), ["late"]):
        append_parquet_file(
            folder, "observations", [(str(n), "20230101", "TMAX", 1) for n in stations]
        )
        with rows_written(f"{folder}/out") as write_counts:
            await_termination(
                start(stream_table(spark, folder, "observations"), f"{folder}/out")
            )
    assert +write_counts == expected


def test_late_station_day_writes_only_changed_alerts(spark, folder):
    initial_rows = [
        (str(n), day(d), 0.0, 0.0, 36.0) for n in range(200) for d in (1, 2, 3, 5, 6, 7)
    ]
    thresholds = {"heat_threshold": 35.0, "cold_threshold": None}
    for rows in (initial_rows, [("7", day(4), 0.0, 0.0, 36.0)]):
        append_parquet_file(folder, "station_days", rows)
        days = stream_table(spark, folder, "station_days")
        with rows_written(f"{folder}/out") as write_counts:
            [table] = await_termination(
                alerts.start_spell_alerts(days, thresholds, f"{folder}/out")
            )
    assert write_counts.total() == 2
    assert_rows(table.groupBy("days").count(), [(3, 398), (7, 1)])


def test_alerts_are_raised_extended_and_merged(spark, folder):
    history = frame(spark, "tmax double, tmin double", [(35.0, 2.0)])

    def process_batch(station_id, tmax_by_day):
        rows = [
            (station_id, day(n), 0.0, 0.0, tmax, 10.0)
            for n, tmax in tmax_by_day.items()
        ]
        append_parquet_file(folder, "station_days", rows)
        days = stream_table(spark, folder, "station_days")
        thresholds = alerts.load_or_compute_thresholds(history, folder)
        [table] = await_termination(alerts.start_spell_alerts(days, thresholds, folder))
        return table.select("station_id", "start_date", "days", "peak_value")

    assert_rows(process_batch("A", {2: 36.0, 4: 36.0, 5: NAN}), [])
    history = frame(spark, "tmax double, tmin double", [(50.0, 2.0)])
    station_b_alert = ("B", day(1), 3, 36.0)
    assert_rows(
        process_batch("B", {1: 36.0, 2: 36.0, 3: 36.0, 4: 35.0}), [station_b_alert]
    )
    assert_rows(
        process_batch("A", {3: 37.0, -2: 38.0, -1: 36.0, 0: 36.0}),
        [station_b_alert, ("A", day(-2), 3, 38.0), ("A", day(2), 3, 37.0)],
    )
    assert_rows(
        process_batch("A", {1: 36.0, 3: 37.0}),
        [station_b_alert, ("A", day(-2), 7, 38.0)],
    )


def test_streaming_scores_match_batch_job(spark, bundle, folder):
    for rows in split_into_micro_batches("score_requests", 2):
        append_parquet_file(folder, "score_requests", rows)
        requests = stream_table(spark, folder, "score_requests")
        tables = await_termination(*start_scoring(requests, bundle, f"{folder}/stream"))
    assert_rows(
        combine_outcomes(*tables),
        score_requests(spark, bundle, folder, f"{folder}/batch"),
    )
