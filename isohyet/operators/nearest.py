"""Exact nearest-neighbour search from grid cells to rain gauges, without a cross join.

Cells and gauges are each grouped into hierarchical tiles with 3D bounding boxes. A dual-tree
traversal refines tile pairs top-down from the whole globe (Gray and Moore, 2001). At each level, a
gauge tile is pruned if its minimum distance to a cell tile exceeds another gauge tile's maximum.
Euclidean distance between unit vectors is monotonic in great-circle distance, so the poles and the
antimeridian need no special handling.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    year,
)

from isohyet.functions.geo import BoundingBox, in_bounding_box
from isohyet.functions.numeric import DECIMALS, nan_to_null
from isohyet.schemas import COORDINATES
from isohyet.session import checkpoint_dataframe

EARTH_RADIUS_KM = 6371.0
GLOBE = BoundingBox(south=-90, north=90, west=-180, east=180)

# Each level subdivides a tile into a 4x4 grid. The smallest tiles are 0.09 degrees wide.
TILE_LEVELS = 6

# Pruning tolerance in Earth radii. Gauges within this margin may still tie with the nearest.
_TIE_MARGIN = 1e-9
_AXES = "xyz"


def find_nearest_gauges(grid: DataFrame, station_days: DataFrame) -> DataFrame:
    """Find the nearest reporting gauge's ``station_id`` and ``distance_km`` per ``year`` and cell.

    A station is a candidate at every location where it reported precipitation that year. Distance
    ties, to the millimetre, are broken by lowest id. Both columns are null for years without
    gauges, and rows with invalid coordinates are ignored.
    """
    key_cols = [year("date").alias("year"), *COORDINATES]
    cells = checkpoint_dataframe(
        _with_cartesian_coordinates(
            grid.filter(in_bounding_box(GLOBE)).select(key_cols).distinct()
        )
    )
    reporting = station_days.filter(
        in_bounding_box(GLOBE) & nan_to_null("prcp").isNotNull()
    )
    gauges = reporting.groupBy(key_cols).agg(F.min("station_id").alias("station_id"))
    gauges = checkpoint_dataframe(_with_cartesian_coordinates(gauges))

    root_tiles = dict.fromkeys(("cell_parent", "gauge_parent"), lit(0).cast("long"))
    pairs = cells.select("year").distinct().withColumns(root_tiles)
    for level in range(1, TILE_LEVELS + 1):
        pairs = _prune_candidate_pairs(
            _expand_tile_pairs(
                pairs,
                _compute_tile_bounds(cells, level),
                _compute_tile_bounds(gauges, level),
            )
        )

    distance = _great_circle_km()
    candidate = struct(
        F.round(distance, DECIMALS), "gauge_station_id", distance.alias("km")
    )
    points = (df.withColumn("parent", _tile_id(TILE_LEVELS)) for df in (cells, gauges))
    nearest = (
        _expand_tile_pairs(pairs, *points)
        .groupBy("year", *(col(f"cell_{name}").alias(name) for name in COORDINATES))
        .agg(F.min(candidate).alias("nearest"))
    )
    return cells.join(nearest, ["year", *COORDINATES], "left").select(
        "year",
        *COORDINATES,
        col("nearest.gauge_station_id").alias("station_id"),
        col("nearest.km").alias("distance_km"),
    )


def _with_cartesian_coordinates(points: DataFrame) -> DataFrame:
    lat, lon = map(radians, COORDINATES)
    unit_vector = cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)
    return points.withColumns(dict(zip(_AXES, unit_vector)))


def _tile_id(level: int) -> Column:
    tiles_per_axis = 4**level
    row, column = (
        floor((col(name) + 180) / 360 * tiles_per_axis) for name in COORDINATES
    )
    return row * tiles_per_axis + least(column, lit(tiles_per_axis - 1))


def _compute_tile_bounds(points: DataFrame, level: int) -> DataFrame:
    bounds = [
        agg(axis).alias(f"{axis}_{agg.__name__}")
        for axis in _AXES
        for agg in (F.min, F.max)
    ]
    tile = _tile_id(level).alias("tile")
    parent = _tile_id(level - 1).alias("parent")
    return points.groupBy("year", parent, tile).agg(*bounds)


def _expand_tile_pairs(
    pairs: DataFrame, cells: DataFrame, gauges: DataFrame
) -> DataFrame:
    """Expand each tile pair into all pairs of its child tiles or points."""
    for prefix, df in (("gauge", gauges), ("cell", cells)):
        prefixed = df.withColumnsRenamed(
            {c: f"{prefix}_{c}" for c in df.columns if c != "year"}
        )
        pairs = pairs.join(prefixed, ["year", f"{prefix}_parent"])
    return pairs


def _prune_candidate_pairs(pairs: DataFrame) -> DataFrame:
    def axis_distance(axis: str, upper: str, lower: str) -> Column:
        cell_minus_gauge = col(f"cell_{axis}_{upper}") - col(f"gauge_{axis}_{lower}")
        gauge_minus_cell = col(f"gauge_{axis}_{upper}") - col(f"cell_{axis}_{lower}")
        return greatest(cell_minus_gauge, gauge_minus_cell, lit(0.0))

    min_dist = sqrt(sum(axis_distance(axis, "min", "max") ** 2 for axis in _AXES))
    max_dist = sqrt(sum(axis_distance(axis, "max", "min") ** 2 for axis in _AXES))
    candidates = pairs.select(
        "year",
        col("cell_tile").alias("cell_parent"),
        col("gauge_tile").alias("gauge_parent"),
        (
            min_dist - F.min(max_dist).over(Window.partitionBy("year", "cell_tile"))
        ).alias("excess"),
    )
    return candidates.filter(col("excess") <= _TIE_MARGIN).drop("excess")


def _great_circle_km() -> Column:
    def norm(sign: int) -> Column:
        return sqrt(
            sum((col(f"cell_{a}") + sign * col(f"gauge_{a}")) ** 2 for a in _AXES)
        )

    return 2 * EARTH_RADIUS_KM * atan2(norm(-1), norm(1))
