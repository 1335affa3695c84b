"""Tests for the ingest, merge and profiling jobs: output files, reruns and failure recovery."""

import random
import shutil
from functools import partial
from pathlib import Path
from unittest import mock

import pytest

from isohyet.functions.geo import BoundingBox
from isohyet.jobs import delivery, ingest, profile
from isohyet.operators.volume import monthly_summary
from isohyet.plans import archive_sql, ingest_sql, study_area_sql
from isohyet.plans import ingest as queries
from isohyet.sources import filesystem, parquet, text_files
from isohyet.sources.tables import read_table
from tests.odd_tables import format_station_line
from tests.stops import InjectedFailure, inject_failure
from tests.support import (
    assert_matches_sql,
    assert_rows,
    list_data_files,
    day,
    frame,
    sorted_rows,
    rows_written,
    write_lines,
)

INGESTION_TIME_COLUMNS = ("ingestion_timestamp", "ingestion_date")


@pytest.fixture
def landing(folder):
    """Write two synthetic yearly files, each with an undated reading and one for the other year."""
    path = f"{folder}/landing"
    write_lines(f"{path}/stations.txt", [format_station_line("A", "1.0", "20.0")])
    write_lines(
        f"{path}/2021.csv", ["A,20210101,TMAX,1", "A,20220101,TMAX,2", "B,bad,TMAX,3"]
    )
    write_lines(
        f"{path}/2022.csv.gz", ["A,20220601,TMAX,4", "B,20210102,TMAX,5", "A,,TMAX,6"]
    )
    return path


def stored(spark, folder, table_name):
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def read_stored_values(spark, folder):
    return sorted(row.value for row in stored(spark, folder, "observations").collect())


def test_ingest_keeps_every_line(spark, odd_dir):
    table = queries.ingest_job(spark, odd_dir)
    assert table.select(*INGESTION_TIME_COLUMNS).dropna().distinct().count() == 1
    assert_matches_sql(
        table.drop(*INGESTION_TIME_COLUMNS), odd_dir, ingest_sql.ENRICHED_DELIVERY
    )


def test_ingest_rerun_completes_all_tables_after_failure(spark, landing, folder):
    with inject_failure(ingest, "save_tables"), pytest.raises(InjectedFailure):
        ingest.ingest(spark, [2020, 2021, 2022], landing, folder)
    table = ingest.ingest(spark, [2020, 2021, 2022], landing, folder)

    assert read_stored_values(spark, folder) == [1, 2, 3, 4, 5, 6]
    assert_rows(stored(spark, folder, "monthly_summary"), monthly_summary(table))
    assert_rows(stored(spark, folder, "quality"), [(6, 0, 2, 0, 0, 0)])
    assert stored(spark, folder, "stations").count() == 1
    files = list_data_files(f"{folder}/observations.parquet")
    assert len(files) == 4 and all(name.endswith(".snappy.parquet") for name in files)
    assert any(name.startswith("year=2022/month=6/") for name in files)


def test_incremental_ingest_skips_unchanged_files_unless_forced(spark, landing, folder):
    def run_ingest(years, **options):
        summary = ingest.ingest_incrementally(spark, years, landing, folder, **options)
        assert_rows(summary, monthly_summary(stored(spark, folder, "observations")))
        return list_data_files(f"{folder}/observations.parquet")

    initial_files = run_ingest([2021])
    assert initial_files < run_ingest([2021, 2022]) == run_ingest([2021, 2022])
    assert read_stored_values(spark, folder) == [1, 2, 3, 4, 5, 6]

    write_lines(f"{landing}/2022.csv.gz", ["C,20220701,TMAX,7"])
    assert initial_files < run_ingest([2021, 2022])
    assert read_stored_values(spark, folder) == [1, 2, 3, 7]

    assert not initial_files & run_ingest([2021], force=True)
    assert read_stored_values(spark, folder) == [1, 2, 3, 7]


def test_correction_in_different_file_format_replaces_year(spark, landing, folder):
    write_lines(
        f"{landing}/2021.csv",
        ["A,20210101,TMAX,1", "A,20210201,TMAX,2"],
        landed_at=1000,
    )
    ingest.ingest_incrementally(spark, [2021], landing, folder)
    write_lines(f"{landing}/2021.csv.gz", ["A,20210101,TMAX,8"])
    ingest.ingest_incrementally(spark, [2021], landing, folder)
    assert read_stored_values(spark, folder) == [8]

    empty_partition_files = list_data_files(
        f"{folder}/observations.parquet/year=2021/month=2"
    )
    ingest.ingest_incrementally(spark, [2021], landing, folder, force=True)
    assert (
        list_data_files(f"{folder}/observations.parquet/year=2021/month=2")
        == empty_partition_files
    )


def test_incremental_ingest_reprocesses_file_after_failure(spark, landing, folder):
    with inject_failure(ingest, "monthly_summary"), pytest.raises(InjectedFailure):
        ingest.ingest_incrementally(spark, [2022], landing, folder)
    summary = ingest.ingest_incrementally(spark, [2021], landing, folder)
    assert read_stored_values(spark, folder) == [1, 2, 3, 4, 5, 6]
    assert_rows(summary, monthly_summary(stored(spark, folder, "observations")))


def test_incremental_ingest_rejects_table_from_full_ingest(spark, landing, folder):
    ingest.ingest(spark, [2021], landing, folder)
    with pytest.raises(ValueError, match="full ingest"):
        ingest.ingest_incrementally(spark, [2022], landing, folder)
    assert read_stored_values(spark, folder) == [1, 2, 3]


def test_upsert_rewrites_only_affected_partitions_and_recovers_from_failure(
    spark, folder
):
    def create_df(*rows):
        return frame(spark, "key string, value int, part int", rows)

    def open_table():
        return parquet.KeyedTable(
            spark, f"{folder}/t", create_df().schema, ["key"], ["part"]
        )

    table = open_table()
    assert table.read().collect() == []
    table.upsert(create_df(("a", 1, 1), ("b", 2, 1), ("c", 3, 2), (None, 4, None)))
    unaffected_files = list_data_files(f"{table.path}/part=2")

    with inject_failure(parquet, "_overwrite", call=2), pytest.raises(InjectedFailure):
        table.upsert(create_df(("a", 5, 1), ("d", 6, 3), (None, 7, None)))
    # Worst-case failure: the old partition is deleted but its replacement is not yet in place.
    shutil.rmtree(f"{table.path}/part=1")

    expected = [("a", 5, 1), ("b", 2, 1), ("c", 3, 2), ("d", 6, 3), (None, 7, None)]
    assert_rows(open_table().read(), expected)
    assert list_data_files(f"{table.path}/part=2") == unaffected_files


def test_pending_updates_read_the_same_as_compacted_updates(spark, folder, monkeypatch):
    monkeypatch.setattr(parquet, "MOST_WAITING_UPDATES", 3)
    expected = {key: (key, 0, key % 3) for key in range(60)}
    rng = random.Random(1)
    df = frame(spark, "key int, value int, part int", expected.values())
    table = parquet.KeyedTable(
        spark, f"{folder}/t.parquet", df.schema, ["key"], ["part"]
    )
    table.overwrite(df)

    for batch_id, batch_size in enumerate([3, 4, 2, 3, 30, 2, 3], start=1):
        keys = rng.sample(range(70), batch_size)
        changes = [(key, batch_id, key % 3, rng.random() < 0.2) for key in keys]
        changes.append((71, batch_id, 2, batch_id % 3 == 0))
        with rows_written(folder) as write_counts:
            table.upsert(
                frame(spark, "key int, value int, part int, removed boolean", changes)
            )
        assert batch_id > 3 or write_counts.total() == len(changes)
        for *row, removed in changes:
            expected[row[0]] = None if removed else row
        assert_rows(table.read(), filter(None, expected.values()))

    parquet.KeyedTable.open(spark, table.path).compact()
    assert_rows(stored(spark, folder, "t"), filter(None, expected.values()))


@pytest.fixture(scope="module")
def before_delivery(spark, tmp_path_factory):
    """Create tables with one reading, plus a pending delivery.

    The delivery updates that reading, inserts another and changes the station's latitude.
    """
    path = str(tmp_path_factory.mktemp("stored"))
    archive = frame(spark, "observations", [("A", "20230101", "TMAX", 10)])
    stations = delivery.store_stations(
        frame(spark, "stations", [("A", 1.0, 2.0)]), path
    )
    delivery.store_features(delivery.store_archive(archive, path), stations, path)
    write_lines(f"{path}/2023.csv", ["A,20230101,TMAX,12", "B,20230101,TMAX,5"])
    write_lines(f"{path}/stations.txt", [format_station_line("A", "3.0", "2.0")])
    return path


@pytest.mark.parametrize("table", ["observations", "stations", "features"])
def test_job_resumes_with_change_log_after_any_write_failure(
    spark, before_delivery, folder, table
):
    delivery_df = text_files.read_observation_files(
        spark, [f"{before_delivery}/2023.csv"]
    )
    lines = text_files.read_station_lines(spark, f"{before_delivery}/stations.txt")
    job = {
        "observations": partial(delivery.merge_delivery, delivery_df),
        "stations": partial(delivery.merge_station_file, lines),
        "features": partial(
            delivery.refresh_features,
            delivery_df,
            text_files.parse_station_lines(lines),
        ),
    }[table]
    baseline_dir = shutil.copytree(before_delivery, f"{folder}/unbroken")
    with mock.patch.object(
        filesystem, "write_json", wraps=filesystem.write_json
    ) as write_spy:
        expected_log = job(baseline_dir).collect()
    assert "updated" in {row.action for row in expected_log}

    for call_number in range(1, write_spy.call_count + 1):
        output_dir = shutil.copytree(before_delivery, f"{folder}/{call_number}")
        with inject_failure(filesystem, "write_json", call_number), pytest.raises(
            InjectedFailure
        ):
            job(output_dir)
        assert_rows(job(output_dir), expected_log)
        assert_rows(
            stored(spark, output_dir, table), stored(spark, baseline_dir, table)
        )


def test_earlier_change_logs_are_preserved_when_later_step_fails(
    spark, before_delivery, folder
):
    output_dir = shutil.copytree(before_delivery, f"{folder}/tables")
    with inject_failure(delivery, "_refresh"), pytest.raises(InjectedFailure):
        delivery.apply_delivery(spark, [2023], output_dir, output_dir)
    assert delivery.apply_delivery(spark, [2023], output_dir, output_dir).count() == 2
    change_log = spark.read.parquet(f"{output_dir}/changes").select(
        "value", "previous_value", "action"
    )
    assert_rows(change_log, [(12, 10, "updated"), (5, None, "inserted")])
    assert stored(spark, output_dir, "station_changes").first().action == "updated"


def test_small_correction_reads_and_writes_only_affected_data(spark, folder):
    def make_readings(station_id, days, base_value):
        return [
            (station_id, f"{day(n):%Y%m%d}", "TMAX", base_value + n % 7) for n in days
        ]

    archive = [
        row for station in "ABCD" for row in make_readings(station, range(1, 366), 100)
    ]
    archive += make_readings("sparse", range(-700, 0, 10), 100)
    stations = frame(spark, "stations", [("A", 1.0, 2.0)])
    delivery.store_features(frame(spark, "observations", archive), stations, folder)
    delivery.store_archive(frame(spark, "observations", archive), folder)
    correction_df = frame(spark, "observations", make_readings("A", [170], 0))

    # Temporarily corrupt the partitions the correction should not need, so that reading them fails.
    needed_partitions = {f"year=2023/month={month}" for month in (5, 6, 7)}
    files = (Path(folder, name) for name in list_data_files(folder) if "/year=" in name)
    backups = {
        file: file.read_bytes()
        for file in files
        if "/".join(file.parts[-3:-1]) not in needed_partitions
    }
    for file, content in backups.items():
        file.write_bytes(bytes(len(content)))
    with rows_written(folder) as write_counts:
        delivery.merge_delivery(correction_df, folder)
        assert delivery.refresh_features(correction_df, stations, folder).count() == 31
    assert (
        write_counts["observations"],
        write_counts["features"],
        write_counts["feature_index"],
    ) == (1, 31, 2)
    for file, content in backups.items():
        file.write_bytes(content)

    two_station_rows = make_readings("sparse", [-355], 0) + make_readings("A", [9], 0)
    sparse_correction_df = frame(spark, "observations", two_station_rows)
    delivery.merge_delivery(sparse_correction_df, folder)
    assert (
        delivery.refresh_features(sparse_correction_df, stations, folder).count() == 62
    )
    merged = read_table(spark, folder, "observations")
    rebuilt = delivery.store_features(merged, stations, f"{folder}/rebuilt")
    assert_rows(
        parquet.KeyedTable.open(spark, f"{folder}/features.parquet").read(), rebuilt
    )


def test_scratch_path_on_cluster_requires_checkpoint_dir():
    session = mock.Mock(**{"conf.get.return_value": None})
    session.sparkContext.configure_mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        filesystem.new_scratch_path(session, "table")
    session.conf.get.return_value = "hdfs:///shared/"
    assert filesystem.new_scratch_path(session, "table").startswith(
        "hdfs:///shared/table-"
    )


def test_merge_delivery_is_idempotent(spark, folder):
    archive = [
        ("A", "20230101", "TMAX", 10, "old"),
        ("A", "20230201", "TMAX", 20),
        (None,),
    ]
    delivery_rows = [
        ("A", "20230101", "TMAX", 12, "high"),
        ("A", "20230101", "TMAX", 11, "low"),
    ]
    delivery_rows += [("A", "20230230", "TMAX", 1), ("A", "20230102", "TMAX", None)]
    delivery.store_archive(frame(spark, "observations", archive), folder)
    february_files = list_data_files(f"{folder}/observations.parquet/year=2023/month=2")

    for expected_actions in ({"updated", "unchanged"}, {"unchanged"}):
        merged = delivery.merge_delivery(
            frame(spark, "observations", delivery_rows), folder
        )
        assert {row.action for row in merged.collect()} == expected_actions
        table = stored(spark, folder, "observations")
        assert_rows(table.select("value", "mflag"), [(11, "low"), (20, None)])
    assert (
        list_data_files(f"{folder}/observations.parquet/year=2023/month=2")
        == february_files
    )
    assert_rows(
        spark.read.parquet(f"{folder}/quarantine").select("source", "reason", "date"),
        [("archive", "station_id", None), ("delivery", "date", "20230230")]
        + [("delivery", "value", "20230102")],
    )


def test_merge_station_file_is_idempotent(spark, odd_dir, folder):
    delivery.store_stations(read_table(spark, odd_dir, "stations"), folder)
    lines = read_table(spark, odd_dir, "station_lines")
    merged = sorted_rows(delivery.merge_station_file(lines, folder).drop("action"))
    rerun_df = delivery.merge_station_file(lines, folder)
    assert {row.action for row in rerun_df.collect()} == {"unchanged"}
    assert_rows(stored(spark, folder, "stations"), merged)


def test_refreshed_features_match_full_rebuild(spark, odd_dir, folder):
    stations = delivery.store_stations(read_table(spark, odd_dir, "stations"), folder)
    archive = delivery.store_archive(read_table(spark, odd_dir, "observations"), folder)
    delivery.store_features(archive, stations, folder)
    landing = f"{folder}/landing"
    text_files.land_observation_lines(
        read_table(spark, odd_dir, "observation_lines"), landing
    )
    write_lines(
        f"{landing}/stations.txt", [format_station_line("EGM00000001", "30.0", "31.0")]
    )

    changes = delivery.apply_delivery(
        spark, range(2021, 2026), landing, folder
    ).collect()
    assert {"EGM00000001", "KEM00000001", "NEW00000001"} <= {
        row.station_id for row in changes
    }
    merged = (read_table(spark, folder, name) for name in ("observations", "stations"))
    rebuilt = delivery.store_features(*merged, f"{folder}/rebuilt")
    parquet.KeyedTable.open(spark, f"{folder}/features.parquet").compact()
    assert_rows(stored(spark, folder, "features").select(rebuilt.columns), rebuilt)

    files = list_data_files(f"{folder}/features.parquet")
    assert (
        delivery.apply_delivery(spark, range(2021, 2026), landing, folder).collect()
        == []
    )
    assert list_data_files(f"{folder}/features.parquet") == files


def test_archive_reports(spark, odd_dir, folder):
    profile.profile_archive(spark, odd_dir, folder)
    reports = {"temperature_histogram": archive_sql.VALUE_HISTOGRAM}
    for name in (
        "column_profile",
        "element_counts",
        "monthly_counts",
        "top_states",
        "top_quality_failures",
        "temperature_stats",
        "tmax_by_month",
    ):
        reports[name] = getattr(archive_sql, name.upper())
    for name, sql in reports.items():
        assert_matches_sql(stored(spark, folder, name), odd_dir, sql)
    assert stored(spark, folder, "station_preview").count() == 5


def test_area_reports(spark, odd_dir, folder):
    profile.profile_area(spark, odd_dir, folder)
    reports = {
        "temperature_histogram": archive_sql.histogram(study_area_sql.AREA_READINGS),
        "regions": study_area_sql.REGION_DISTRIBUTION,
    }
    for name in (
        "top_countries_by_observations",
        "top_countries_by_stations",
        "country_profiles",
        "top_elements_per_country",
        "precipitation_stats",
        "tmax_by_region",
        "tmax_trend",
    ):
        reports[name] = getattr(study_area_sql, name.upper())
    for name, sql in reports.items():
        assert_matches_sql(stored(spark, folder, name), odd_dir, sql)
    assert stored(spark, folder, "observation_preview").count() == 10
    assert stored(spark, folder, "column_profile").count() == 22


def test_empty_area_returns_zero_counts(spark, odd_dir, folder):
    summary = profile.profile_area(spark, odd_dir, folder, BoundingBox(80, 81, 0, 1))
    assert_rows(summary, [(0, 0, 0, None, None, None, 0, None, 0, 0.0)])
