"""Synthetic minority oversampling (SMOTE; Chawla et al., 2002)."""

from pyspark.ml.feature import StandardScalerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    zip_with,
)

from isohyet.functions.randomness import SEED, uniform
from isohyet.operators.examples import (
    ClassSizes,
    lookup_by_label,
    class_sizes,
    with_random_rank,
)
from isohyet.operators.neighbours import (
    NUM_NEIGHBOURS,
    NeighbourSearchConfig,
    find_same_class_neighbours,
)
from isohyet.operators.scaling import fit_scaler, standardize
from isohyet.session import checkpoint_dataframe, get_shuffle_partitions

COPIES_PER_CHUNK = 1000


def compute_oversampled_sizes(sizes: ClassSizes) -> dict[int, int]:
    """Return class sizes after oversampling. Singleton classes lack neighbours and cannot grow."""
    return {
        label: max(sizes.values()) if size > 1 else size
        for label, size in sizes.items()
    }


def oversample(
    examples: DataFrame,
    num_neighbours: int = NUM_NEIGHBOURS,
    seed: int = SEED,
    sizes: ClassSizes | None = None,
    scaler: StandardScalerModel | None = None,
    search: NeighbourSearchConfig = NeighbourSearchConfig(),
) -> DataFrame:
    """Oversample each class to the majority size by interpolating between same-class neighbours.

    Original examples are kept, with their id as ``base_id`` and ``copy_no`` 0. For synthetic rows,
    ``share`` is the interpolation fraction from the base to ``neighbour_id``. The neighbour search
    uses standardised features, but the returned ``features`` are unscaled. ``sizes`` and ``scaler``
    are computed if not provided.
    """
    sizes = sizes or class_sizes(examples)
    deficits = {
        label: size - sizes[label]
        for label, size in compute_oversampled_sizes(sizes).items()
    }
    minority_sizes = {label: size for label, size in sizes.items() if deficits[label]}
    originals = examples.select(
        col("example_id").alias("base_id"),
        lit(0).alias("copy_no"),
        "label",
        lit(None).cast(examples.schema["example_id"].dataType).alias("neighbour_id"),
        lit(None).cast("double").alias("share"),
        "features",
    )
    if not minority_sizes:
        return originals

    minority = checkpoint_dataframe(
        examples.filter(col("label").isin(*minority_sizes)).select(
            "example_id", "label", "features"
        )
    )
    scaled = standardize(minority, scaler or fit_scaler(examples))
    pairs = find_same_class_neighbours(
        scaled, num_neighbours, seed, search, minority_sizes
    )
    quotas = _with_quota(minority, minority_sizes, deficits, seed).join(
        _collect_neighbours(pairs, minority), "example_id"
    )
    max_quota = max(
        deficits[label] // size + 1 for label, size in minority_sizes.items()
    )
    return originals.unionByName(_interpolate(_explode_copies(quotas, max_quota), seed))


def _with_quota(
    minority: DataFrame, sizes: ClassSizes, deficits: ClassSizes, seed: int
) -> DataFrame:
    """Divide each class's deficit evenly among its examples, assigning the remainder at random."""
    base_quota = lookup_by_label(
        {label: deficits[label] // size for label, size in sizes.items()}
    )
    remainder = lookup_by_label(
        {label: deficits[label] % size for label, size in sizes.items()}
    )
    quota = (
        (base_quota + (col("rank") <= remainder).cast("int")).cast("int").alias("quota")
    )
    return (
        with_random_rank(minority, "base", seed)
        .select(*minority.columns, quota)
        .filter("quota > 0")
    )


def _collect_neighbours(pairs: DataFrame, minority: DataFrame) -> DataFrame:
    """Collect each example's few neighbours and their features to avoid a join after exploding."""
    neighbour_features = minority.select(
        col("example_id").alias("neighbour_id"), "features"
    )
    neighbour = struct("rank", "neighbour_id", "features")
    return (
        pairs.join(neighbour_features, "neighbour_id")
        .groupBy("example_id")
        .agg(sort_array(collect_list(neighbour)).alias("partners"))
    )


def _explode_copies(quotas: DataFrame, max_quota: int) -> DataFrame:
    """Explode to one row per ``copy_no``, first repartitioning large quotas in chunks to avoid skew."""
    start: Column = lit(1)
    if max_quota > COPIES_PER_CHUNK:
        chunk_starts = sequence(start, "quota", lit(COPIES_PER_CHUNK))
        num_partitions = get_shuffle_partitions(quotas.sparkSession)
        chunks = quotas.withColumn("first", explode(chunk_starts))
        quotas = chunks.repartition(num_partitions, "example_id", "first")
        start = col("first")
    end = least(col("quota"), start + (COPIES_PER_CHUNK - 1))
    return quotas.withColumn("copy_no", explode(sequence(start, end)))


def _interpolate(copies: DataFrame, seed: int) -> DataFrame:
    neighbour_idx = uniform("partner", seed, "example_id", "copy_no") * F.size(
        "partners"
    )
    sampled = copies.withColumns(
        {
            "partner": col("partners")[neighbour_idx.cast("int")],
            "share": uniform("share", seed, "example_id", "copy_no"),
        }
    )
    interpolated = zip_with(
        "features", "partner.features", lambda a, b: a + col("share") * (b - a)
    )
    return sampled.select(
        col("example_id").alias("base_id"),
        "copy_no",
        "label",
        "partner.neighbour_id",
        "share",
        interpolated.alias("features"),
    )
