"""Approximate nearest neighbours within each class, at a cost linear in the number of examples.

Examples are sorted by the list of their nearest random pivots, which places similar examples close
together (a permutation prefix index; Esuli, 2012). Each ordering is split into equal-sized blocks,
and each block is searched within a task. Results from several independent orderings are merged to
recover neighbours separated by a block boundary. Blocks are assigned by rank, so dense regions and
duplicate examples cannot skew their size. Classes of all sizes use the same code path.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    floor,
    inline,
    posexplode,
    sort_array,
    struct,
)

from isohyet.functions.randomness import SEED, uniform
from isohyet.operators.examples import ClassSizes, lookup_by_label, class_sizes
from isohyet.operators.running import with_running_rank, with_quantile_buckets
from isohyet.session import checkpoint_dataframe

NUM_NEIGHBOURS = 5
NUM_PIVOTS = 250
PREFIX_LENGTH = 5


class NeighbourSearchConfig(NamedTuple):
    """Each example is compared with up to ``block_rows`` others in each of ``orders`` orderings."""

    block_rows: int = 2048
    orders: int = 4


def find_same_class_neighbours(
    scaled: DataFrame,
    k: int = NUM_NEIGHBOURS,
    seed: int = SEED,
    search: NeighbourSearchConfig = NeighbourSearchConfig(),
    sizes: ClassSizes | None = None,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours of each standardised example within its class.

    If fewer exist, all are returned. The output has ``example_id``, ``label``, ``rank``,
    ``neighbour_id`` and the exact Euclidean ``distance``, and is deterministic for given rows
    and seed.
    """
    if search.block_rows < 2 * (k + 1):
        raise ValueError(
            "a block must hold at least twice an example with its neighbours"
        )
    scaled = scaled.select("example_id", "label", "features")
    sizes = sizes or class_sizes(scaled)
    blocked = _assign_blocks(scaled, sizes, search, seed)

    candidate = struct("distance", "neighbour_id")
    nearest = F.slice(sort_array(array_distinct(collect_list(candidate))), 1, k)
    return (
        _search_blocks(blocked, k)
        .groupBy("example_id", "label")
        .agg(nearest.alias("nearest"))
        .select("example_id", "label", posexplode("nearest"))
        .select(
            "example_id",
            "label",
            (col("pos") + 1).alias("rank"),
            "col.neighbour_id",
            "col.distance",
        )
    )


def _assign_blocks(
    scaled: DataFrame, sizes: ClassSizes, search: NeighbourSearchConfig, seed: int
) -> DataFrame:
    """Return one row per example and ``order`` with its ``block``. Ranking omits the features."""
    pivots = _sample_pivots(scaled, sizes, search.orders * NUM_PIVOTS, seed)
    keyed = checkpoint_dataframe(_with_pivot_sort_keys(scaled, pivots, search.orders))
    # Add jitter to spread examples with equal sort keys, such as duplicates, across tasks.
    sort_key = col("place") + uniform("place", seed, "example_id", "order")
    exploded = keyed.select(
        "example_id", "label", posexplode("places").alias("order", "place")
    )
    bucketed = with_quantile_buckets(exploded.withColumn("place", sort_key), "place")
    ranked = with_running_rank(bucketed, ["label", "order"], ["place", "example_id"])

    num_blocks = lookup_by_label(
        {label: math.ceil(size / search.block_rows) for label, size in sizes.items()}
    )
    block = floor((col("rank") - 0.5) / col("rank_total") * num_blocks).alias("block")
    assignments = ranked.groupBy("example_id").agg(
        collect_list(struct("order", block)).alias("blocks")
    )
    return keyed.join(assignments, "example_id").select(
        *scaled.columns, inline("blocks")
    )


def _sample_pivots(
    scaled: DataFrame, sizes: ClassSizes, num_pivots: int, seed: int
) -> dict[int, np.ndarray]:
    """Sample up to ``num_pivots`` examples from each class, returning one matrix per class.

    A Bernoulli filter keeps roughly that many rows, which avoids a shuffle or per-class sort.
    """
    rand = uniform("pivot", seed, "example_id")
    sampled = scaled.filter(rand * lookup_by_label(sizes) < num_pivots).select(
        "label", rand, "features"
    )
    pivots: dict[int, list] = {}
    for label, _, features in sorted(sampled.collect()):
        pivots.setdefault(label, []).append(features)
    return {label: np.array(points[:num_pivots]) for label, points in pivots.items()}


def _with_pivot_sort_keys(
    scaled: DataFrame, pivots: dict[int, np.ndarray], num_orders: int
) -> DataFrame:
    """Add ``places``: one sort key per ordering, encoding the nearest pivot indices as digits."""

    @arrow_udf("array<double>")
    def compute_sort_keys(label: pa.Array, features: pa.Array) -> pa.Array:
        labels = label.to_numpy()
        points = features.flatten().to_numpy().reshape(len(features), -1)
        keys = np.zeros((len(points), num_orders))
        for class_label, class_pivots in pivots.items():
            class_mask = labels == class_label
            for order in range(num_orders):
                order_pivots = class_pivots[order::num_orders]
                distances = (order_pivots**2).sum(axis=1) - 2 * points[
                    class_mask
                ] @ order_pivots.T
                prefix = np.argsort(distances, axis=1)[:, :PREFIX_LENGTH]
                keys[class_mask, order] = (
                    prefix @ NUM_PIVOTS ** np.arange(prefix.shape[1])[::-1]
                )
        return pa.ListArray.from_arrays(
            np.arange(0, keys.size + 1, num_orders), keys.ravel()
        )

    return scaled.withColumn("places", compute_sort_keys("label", "features"))


def _search_blocks(blocked: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` nearest neighbours of each example within each of its blocks."""

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("example_id")
        num_rows = block.num_rows
        block_k = min(k, block.num_rows - 1)
        points = (
            block["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(num_rows, -1)
        )
        # Squared distances minus a per-row constant preserve ranking and need one matrix product.
        scores = points @ (-2 * points.T)
        scores += (points**2).sum(axis=1)
        np.fill_diagonal(scores, np.inf)
        query_idx = np.repeat(np.arange(num_rows), block_k)
        neighbour_idx = np.argpartition(scores, block_k, axis=1)[:, :block_k].ravel()
        return pa.table(
            {
                "example_id": block["example_id"].take(query_idx),
                "label": block["label"].take(query_idx),
                "neighbour_id": block["example_id"].take(neighbour_idx),
                "distance": np.linalg.norm(
                    points[query_idx] - points[neighbour_idx], axis=1
                ),
            }
        )

    id_type = dict(blocked.dtypes)["example_id"]
    schema = f"example_id {id_type}, label int, neighbour_id {id_type}, distance double"
    return blocked.groupBy("label", "order", "block").applyInArrow(search_block, schema)
