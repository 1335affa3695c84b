"""Class-aware feature binning for tree split candidates.

MLlib uses feature quantiles as split candidates. An event's sharp threshold falls between two
candidates, so every tree spends its deeper levels, at one data pass each, on the rows in between.
To avoid this, training values are first snapped to a grid of the quantiles plus each class's min
and max. MLlib then splits at the midpoints between grid points, which captures such a threshold
exactly, and the fitted trees apply equally to unsnapped values.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, percentile_approx, posexplode

from isohyet.operators.scaling import SCALED_VECTOR

ClassRanges = dict[int, np.ndarray]


def class_ranges(df: DataFrame, features: Column) -> ClassRanges:
    """Compute the min and max of each feature per class in a single scan."""
    values = df.select("label", posexplode(features).alias("feature", "value"))
    stats = (
        values.groupBy("label", "feature").agg(F.min("value"), F.max("value")).collect()
    )
    ranges_by_label: dict[int, list] = {}
    for label, _, *min_max in sorted(stats):
        ranges_by_label.setdefault(label, []).append(min_max)
    return {label: np.array(ranges) for label, ranges in ranges_by_label.items()}


def feature_grids(
    df: DataFrame, labels: Sequence[int], bins: int, ranges: ClassRanges | None = None
) -> tuple[list[list[float]], ClassRanges]:
    """Return an ascending grid of at most ``bins`` points per feature, and the per-class ranges.

    Both are computed from all rows; passing precomputed ``ranges`` saves a scan. The quantile rank
    error is at most 1/20 of a bin.
    """
    quantile_bins = bins - 2 * len(labels)
    if quantile_bins < 2:
        raise ValueError(f"{bins} bins are too few for {len(labels)} classes")
    features = vector_to_array(SCALED_VECTOR)
    ranges = ranges or class_ranges(df, features)
    quantiles = percentile_approx(
        "value",
        [i / quantile_bins for i in range(1, quantile_bins)],
        20 * quantile_bins,
    )
    values = posexplode(features).alias("feature", "value")
    quantile_rows = df.select(values).groupBy("feature").agg(quantiles).collect()

    quantile_points = [
        feature_quantiles for _, feature_quantiles in sorted(quantile_rows)
    ]
    class_bounds = np.hstack([ranges[label] for label in labels])
    grids = [grid.tolist() for grid in map(np.union1d, quantile_points, class_bounds)]
    return grids, {label: ranges[label] for label in labels}


def snap_to_grids(df: DataFrame, grids: list[list[float]]) -> DataFrame:
    """Snap each scaled feature to the nearest point of its grid, rounding down on ties.

    The search is vectorised over batches, since Spark would interpret each step for each value.
    """
    points = [np.array(grid, dtype=float) for grid in grids]
    midpoints = [(grid[:-1] + grid[1:]) / 2 for grid in points]

    @arrow_udf("array<double>")
    def snap_batch(vectors: pa.Array) -> pa.Array:
        values = vectors.flatten().to_numpy().reshape(len(vectors), len(points))
        grid_indices = map(np.searchsorted, midpoints, values.T)
        snapped = np.column_stack(
            [grid[indices] for grid, indices in zip(points, grid_indices)]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * len(points), snapped.ravel()
        )

    return df.withColumn(
        SCALED_VECTOR, array_to_vector(snap_batch(vector_to_array(SCALED_VECTOR)))
    )
