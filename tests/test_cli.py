"""End-to-end CLI tests that feed the output of each command into the next."""

import pytest

from isohyet.cli import main
from isohyet.sources import text_files
from isohyet.sources.tables import read_table
from tests.support import assert_rows, read_json_lines

YEARS_ARG = "--years 2021 2022 2023 2024 2025"


def run(command: str) -> None:
    main(command.split())


def test_end_to_end_from_ingestion_to_scoring(spark, data_dir, folder):
    def read_output(path):
        return spark.read.parquet(f"{folder}/{path}")

    lines_df = read_table(spark, data_dir, "observation_lines")
    text_files.land_observation_lines(lines_df, f"{folder}/in")
    text_files.land_station_lines(
        read_table(spark, data_dir, "station_lines"), f"{folder}/in"
    )

    run(f"ingest {folder}/in {folder}/tables {YEARS_ARG} --incremental")
    total_rows = read_output("tables/observations.parquet").count()
    run(f"profile archive {folder}/tables {folder}/archive")
    assert read_output("archive/headline.parquet").first().total_records == total_rows
    run(f"profile area {folder}/tables {folder}/area --box -90 0 -180 180")
    assert 0 < read_output("area/headline.parquet").first().total_records < total_rows
    run(f"query monthly_counts {folder}/tables {folder}/counts")
    assert (
        read_output("counts/monthly_counts.parquet").toPandas().row_count.sum()
        == total_rows
    )
    run(f"stream observations {folder}/in {folder}/live")
    run(f"stream monthly-summary {folder}/live {folder}/live")
    assert_rows(
        read_output("live/monthly_summary.parquet"),
        read_output("tables/monthly_summary.parquet"),
    )

    run(f"train forest {folder}/tables {folder}/model --trees 3 --box -90 90 -180 180")
    assert [
        report["model_name"] for report in read_json_lines(f"{folder}/model/reports")
    ] == ["forest"]
    run(
        f"score requests {data_dir} {folder}/scores --bundle {folder}/model/models/forest"
    )
    processed_count = (
        read_output("scores/responses.parquet").count()
        + read_output("scores/rejects.parquet").count()
    )
    assert processed_count == read_table(spark, data_dir, "score_requests").count()


@pytest.mark.parametrize(
    "command",
    ["", "ingest a b", "query nothing a b", "stream responses a b", "store a ./a/"],
)
def test_rejects_invalid_and_unsafe_commands(command):
    with pytest.raises(SystemExit):
        run(command)
