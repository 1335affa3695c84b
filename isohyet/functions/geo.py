"""Areas, regions, countries and grid cells, from ``latitude``, ``longitude`` and ``station_id``."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, get, lit, substring, when

from isohyet.functions.numeric import nan_to_null


class BoundingBox(NamedTuple):
    south: float
    north: float
    west: float
    east: float


STUDY_AREA = BoundingBox(south=-35.0, north=37.0, west=-18.0, east=52.0)
REGIONS = (
    "North_Africa",
    "Southern_Africa",
    "West_Africa",
    "East_Africa",
    "Central_Africa",
)

# Coordinates have a resolution of 1/10,000 degree, so a 0.05-degree grid cell spans 500 steps.
STEPS_PER_DEGREE = 10_000
STEPS_PER_CELL = 500


def in_bounding_box(box: BoundingBox) -> Column:
    """Check whether a row is inside ``box`` (inclusive). Missing coordinates never match."""
    return col("latitude").between(box.south, box.north) & col("longitude").between(
        box.west, box.east
    )


def country_code() -> Column:
    return substring("station_id", 1, 2)


def region_index(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Map coordinates to an index into ``REGIONS``, or null if either is missing."""
    latitude = nan_to_null(latitude)
    longitude = nan_to_null(longitude)
    return (
        when(latitude.isNull() | longitude.isNull(), None)
        .when(latitude > 23, 0)
        .when(latitude < -10, 1)
        .when(longitude < 10, 2)
        .when(longitude > 30, 3)
        .otherwise(4)
    )


def region() -> Column:
    """Return the row's study-area region name, or null if a coordinate is missing."""
    return get(lit(list(REGIONS)), region_index())


def grid_index(coordinate: str) -> Column:
    """Return the grid cell index along one axis. Rounding first keeps cell boundaries exact."""
    return floor(F.round(nan_to_null(coordinate) * STEPS_PER_DEGREE) / STEPS_PER_CELL)
