"""Exact top-k search by integer inner product with MaxScore (Turtle and Flood, 1995).

Each vector dimension is treated as a term. Rows are hash-partitioned into shards and queries into
blocks, both of bounded size. Each task indexes one shard and searches it for one block, and the
per-shard results are then merged by query. Neither side is broadcast, as both grow with the data.
"""

from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from isohyet.llm import frames

# Below this squared norm, every partial inner product of two vectors fits in 64 bits.
MAX_SQUARED_NORM = 2.0**62


def quantise(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``weights``, mapping each ``embedding`` value x to floor(scale * x).

    Rows are dropped if the id or vector is null, if a component is null or not finite, or if the
    weights are large enough to overflow a score. Other columns are ignored.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_df = vectors.filter(
        col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM)
    )
    weights = transform(scaled, lambda x: floor(x))
    return valid_df.select(col("vec_id").cast("long"), weights.alias("weights"))


def top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    shard_rows: int = 8192,
    block_queries: int = 8192,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for up to ``k`` top-scoring rows per query.

    Both inputs come from ``quantise``. Ties go to the smaller ``vec_id``, and rows with the query's
    own id are excluded. Duplicate rows are separate candidates, while queries are deduplicated.
    Shorter vectors are zero-padded. If either input is empty, so is the result.
    """
    rows = frames.stored(
        rows.withColumn("number", monotonically_increasing_id()), "vectors"
    )
    numbered_queries = queries.distinct().withColumn(
        "number", monotonically_increasing_id()
    )
    queries = frames.stored(numbered_queries, "queries")
    num_shards = rows.count() // shard_rows + 1
    num_blocks = queries.count() // block_queries + 1

    def search_shard(query_block, candidates):
        return _search_shard(query_block, candidates, k)

    def group_by_cell(df: DataFrame, shard: Column, block: Column):
        return df.withColumns({"shard": shard, "block": block}).groupBy(
            "shard", "block"
        )

    frames.distribute_package(rows.sparkSession)
    query_groups = group_by_cell(
        queries, _explode_buckets(num_shards), _hash_bucket(num_blocks)
    )
    hits = query_groups.cogroup(
        group_by_cell(rows, _hash_bucket(num_shards), _explode_buckets(num_blocks))
    ).applyInArrow(search_shard, "number long, query_id long, vec_id long, score long")
    rank = row_number().over(
        Window.partitionBy("number").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("number"), num_buckets).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1)))


def _search_shard(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    query_index_chunks, vec_ids, scores = ([np.empty(0, np.int64)] for _ in range(3))
    query_ids = queries["vec_id"].to_numpy()
    if len(rows):
        shard = Shard(rows["vec_id"].to_numpy(), _to_matrix(rows["weights"]), k)
        for query_index, query in enumerate(_to_matrix(queries["weights"])):
            top_ids, top_scores = shard.search(query, query_ids[query_index])
            query_index_chunks.append(np.full(len(top_ids), query_index))
            vec_ids.append(top_ids)
            scores.append(top_scores)
    query_indices = np.concatenate(query_index_chunks)
    return pa.table(
        {
            "number": queries["number"].take(query_indices),
            "query_id": query_ids[query_indices],
            "vec_id": np.concatenate(vec_ids),
            "score": np.concatenate(scores),
        }
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


class Shard:
    """An inverted index holding each term's nonzero postings and its weight bounds."""

    def __init__(self, vec_ids: np.ndarray, vectors: np.ndarray, k: int):
        self.vec_ids = vec_ids
        self.vectors = vectors
        self.k = k
        self.weights = np.ascontiguousarray(vectors.T)
        self.postings = [
            (np.flatnonzero(term), term[term != 0]) for term in self.weights
        ]
        self.lowest = vectors.min(0, initial=0)
        self.highest = vectors.max(0, initial=0)
        by_weight = np.argsort(self.weights, axis=1)
        self.lowest_rows = by_weight[:, : k + 1]
        self.highest_rows = by_weight[:, -k - 1 :]

    def search(self, query: np.ndarray, own_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top k rows, excluding ``own_id``."""
        num_terms = len(self.weights)
        query = np.pad(query[:num_terms], (0, max(0, num_terms - len(query))))
        upper_bounds = np.maximum(query * self.lowest, query * self.highest)
        terms = [term for term in np.argsort(upper_bounds).tolist() if query[term]]
        # prefix_bounds[n] is the maximum score contribution of the n lowest-impact terms.
        prefix_bounds = list(accumulate(upper_bounds[terms].tolist(), initial=0))
        threshold = self._first_threshold(query, own_id)
        first_essential = max(0, bisect_left(prefix_bounds, threshold) - 1)

        scores = np.zeros(len(self.vec_ids), np.int64)
        for term in terms[first_essential:]:
            rows, weights = self.postings[term]
            np.add.at(scores, rows, query[term] * weights)

        rows = np.flatnonzero(
            (scores >= threshold - prefix_bounds[first_essential])
            & (self.vec_ids != own_id)
        )
        scores = scores[rows]
        for i in reversed(range(first_essential)):
            scores += query[terms[i]] * self.weights[terms[i]].take(rows)
            competitive = np.flatnonzero(scores >= threshold - prefix_bounds[i])
            rows = rows[competitive]
            scores = scores[competitive]

        top_indices = np.lexsort((self.vec_ids[rows], -scores))[: self.k]
        return self.vec_ids[rows[top_indices]], scores[top_indices]

    def _first_threshold(self, query: np.ndarray, own_id: int) -> int:
        """Return the initial pruning threshold: the k-th best score among the per-term top rows."""
        candidates = np.union1d(
            self.highest_rows[query > 0], self.lowest_rows[query < 0]
        )
        candidates = candidates[self.vec_ids[candidates] != own_id]
        if len(candidates) < self.k:
            return np.iinfo(np.int64).min
        return int(np.sort(self.vectors[candidates] @ query)[-self.k])
