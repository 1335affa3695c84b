"""Tests for reading delivered text files. All lines, including malformed ones, are synthetic."""

import pytest

from isohyet.sources import text_files
from tests.odd_tables import format_station_line
from tests.support import assert_rows, frame, write_lines


def parse(spark, *lines):
    return text_files.parse_observation_lines(
        frame(spark, "line string", [(x,) for x in lines])
    )


def test_parsing_preserves_raw_field_values(spark):
    assert_rows(
        parse(spark, " ke1,2023-1-1,tmax ,287,, ,S,0700,extra", '"a,b"', "", "   "),
        [
            (" ke1", "2023-1-1", "tmax ", 287, None, " ", "S", "0700"),
            ('"a', 'b"', None, None, None, None, None, None),
        ],
    )


def test_value_parsing_accepts_only_plain_32_bit_integers(spark):
    expected = {"+7": 7, "007": 7, "-2147483648": -(2**31), "2147483648": None}
    expected |= dict.fromkeys([" 7", "7 ", "7.5", "7.0", "1e3", "x", "-", "٧"])
    parsed_df = parse(spark, *(f"{text},,,{text}" for text in expected))
    assert dict(parsed_df.select("station_id", "value").collect()) == expected


def test_reads_plain_gzipped_and_multipart_years_as_one_table(spark, folder):
    write_lines(f"{folder}/2021.csv", ["A,20210101,TMAX,1"])
    write_lines(f"{folder}/2021.csv.gz", ["A,20210101,TMAX,1"])
    write_lines(f"{folder}/2022.csv.gz", ["A,20220101,TMAX,2", ""])
    lines = frame(spark, "observation_lines", [(2023, "A,20230101,TMAX,3")] * 2)
    text_files.land_observation_lines(lines.repartition(2), folder, compression="gzip")

    files = text_files.find_yearly_files(spark, folder, range(2020, 2025))
    assert list(files) == [2021, 2022, 2023]
    values = text_files.read_observation_files(spark, files.values()).select("value")
    assert_rows(values, [(1,), (2,), (3,), (3,)])


def test_selects_latest_file_for_each_year(spark, folder, caplog):
    write_lines(f"{folder}/2021.csv", ["A,20210101,TMAX,1"], landed_at=1000)
    write_lines(f"{folder}/2021.csv.gz", ["A,20210101,TMAX,2"], landed_at=2000)
    assert text_files.find_yearly_files(spark, folder, [2021])[2021].endswith(".gz")
    assert "supersedes" in caplog.text


def test_fixed_width_station_fields_use_character_offsets(spark, folder):
    lines = [
        format_station_line(
            "A", "-1.2500", "36.7500", "-999.9", "NB", "SÃO  𝛼", "GSN", "HCN", "00042"
        ),
        format_station_line("B", "n/a", "NaN", "", "", "ENDS HERE").rstrip(),
    ]
    write_lines(f"{folder}/stations.txt", lines)
    assert_rows(
        text_files.read_station_file(spark, f"{folder}/stations.txt"),
        [
            ("A", -1.25, 36.75, -999.9, "NB", "SÃO  𝛼", "GSN", "HCN", "00042"),
            ("B", None, None, None, "", "ENDS HERE", "", "", ""),
        ],
    )


def test_missing_station_file_raises_error(spark, folder):
    with pytest.raises(FileNotFoundError, match="station file"):
        text_files.read_station_file(spark, f"{folder}/stations.txt")
