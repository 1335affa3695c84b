"""Tests for the nearest gauge lookup per grid cell against a brute-force SQL reference."""

import numpy as np

from isohyet.plans import series, series_sql
from tests.support import NAN, append_parquet_file, assert_matches_sql, day


def test_nearest_gauge_matches_sql_globally_with_ties_relocations_and_missing_years(
    spark, folder
):
    rng = np.random.default_rng(1)

    def sample_coordinates(count):
        uniform_coords = rng.uniform((-90, -180), (90, 180), (count, 2))
        return np.vstack(
            [uniform_coords, rng.normal((5, 30), 0.2, (count, 2))]
        ).tolist()

    cells = [
        *sample_coordinates(400),
        (0.0, 180.0),
        (0.0, -179.99),
        (90.0, 10.0),
        (-50.0, 0.0),
    ]
    invalid_cells = [(91.0, 0.0), (0.0, NAN)]
    rows = [(day(1), *cell) for cell in cells + invalid_cells] + [
        (day(n), 1.0, 1.0) for n in (-9, 400)
    ]
    append_parquet_file(folder, "rain_grid", rows)

    gauges = [
        (f"g{n}", day(1), *coords, None, None, 0.0)
        for n, coords in enumerate(sample_coordinates(150))
    ]
    for station_id, coords, prcp in [
        ("date line", (0.0, 179.98), 1.0),
        ("pole", (89.9, -170.0), 1.0),
        ("tie b", (-50.0, 0.01), 1.0),
        ("tie a", (-50.0, -0.01), 1.0),
        ("silent", (-50.0, 0.0), NAN),
        ("nowhere", (None, 0.0), 1.0),
    ]:
        gauges.append((station_id, day(2), *coords, None, None, prcp))
    gauges += [
        ("moved", day(400 + n), -40.0 * n, 170.0, None, None, 1.0) for n in range(2)
    ]
    append_parquet_file(folder, "station_days", gauges)

    actual = series.nearest_gauge_per_cell(spark, folder)
    assert_matches_sql(actual, folder, series_sql.NEAREST_GAUGE_PER_CELL)
