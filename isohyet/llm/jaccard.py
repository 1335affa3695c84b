"""An exact Jaccard self-join on word shingles with grouped prefixes (Bouros et al., 2012).

Shingles are ordered by ascending corpus frequency. Two sets can only match if their prefixes in
that order share a shingle. Each step of the join narrows down the candidates:

1. Deduplicate documents with identical shingle sets.
2. Prune sets whose prefix contains only private shingles, i.e. those found in no other set.
3. Group the remaining sets by size and prefix, so that only groups are indexed and filtered.
4. Verify each set against its group's leader, and against the leader of one central group per
   prefix shingle. This connects a large cluster of near-duplicates in linear time.
5. Filter, expand and verify every remaining pair of groups from different components.

Pairs within a connected component are skipped, since they cannot change it. Shingles are compared
by 64-bit hashes and sets by 128-bit hashes. To handle skew, hot keys are counted before the
shuffle, and joins on them are salted.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_intersect,
    array_sort,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    max_by,
    md5,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from isohyet.llm import frames, ragged, skew
from isohyet.llm.components import connected_components, relabel
from isohyet.llm.shingles import shingle_sets
from isohyet.session import get_shuffle_partitions

# Step 2 samples private shingles from a fraction of the hash range: the prefix fraction plus this
# margin. Sets with too few private shingles continue to step 3, so it does not affect the result.
_PRIVATE_MARGIN = 0.15

# Approximate number of shingles a task compares at once in step 2.
_BUCKET_SHINGLES = 2**20

_NO_OWNER = 0

# A token is a shingle's sort key: its log2 frequency, followed by this many bits of its hash.
_HASH_BITS = 57

# Join keys for the postings self-join. They are not prefixed with left_ or right_.
_MEETING_KEYS = ("token", "outside")


@dataclass(frozen=True)
class SimilarityConfig:
    """Two sets of ``width``-word shingles match if their Jaccard index is at least ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and up to 1"
            )

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        numerator, denominator = self._ratio
        return (
            overlap.cast("long") * (denominator + numerator)
            >= (size + other_size) * numerator
        )

    def prefix_length(self, size: Column) -> Column:
        numerator, denominator = self._ratio
        return (
            call_function("div", size * (denominator - numerator), lit(denominator)) + 1
        )


class SimilarPairs(NamedTuple):
    """``links`` (``left_id, right_id, jaccard``) and ``members`` (``doc_id, representative_id``)."""

    links: DataFrame
    members: DataFrame


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's minimum id) per row.

    Text is split on ASCII whitespace, and A-Z are lowercased. A text shorter than the shingle width
    yields one shingle. Null or blank texts have no shingles and match nothing. Long texts are not
    truncated. Duplicate rows match like any other copies. Rows with a null id are matched too, but
    ``component_id`` is null only if every id in the component is null. Extra columns are ignored,
    and empty input gives empty output.
    """
    rows = _assign_components(docs, similarity)
    component_ids = _min_id_per_key(rows, "component", "component_id")
    labelled = skew.salted_lookup_join(
        rows, component_ids.drop("count"), "component", counts=component_ids
    )
    return labelled.select("doc_id", col("size").alias("n_shingles"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``near_duplicate_groups`` group.

    Null ids sort last. Rows with the same id and text are deduplicated to exactly one.
    """
    rows = _assign_components(docs, similarity)
    key_counts = rows.groupBy("component", "doc_id", "row_key").count()
    first_row_key = F.min(struct(col("doc_id").isNull(), "doc_id", "row_key"))[
        "row_key"
    ]
    representatives = key_counts.groupBy("component").agg(
        first_row_key.alias("row_key"), lit(True).alias("stays")
    )
    flagged = key_counts.join(representatives.drop("component"), "row_key", "left")
    duplicates = flagged.filter(col("stays").isNull() | (col("count") > 1))
    duplicates = frames.stored(duplicates.select("row_key", "stays"), "surplus")

    keys_to_drop = frames.broadcast_if_small(duplicates.filter("stays IS NULL"))
    retained_rows = frames.to_keyed_rows(docs).join(
        keys_to_drop, "row_key", "left_anti"
    )
    return frames.deduplicate_by_row_key(
        retained_rows, duplicates.filter("stays")
    ).select("row.*")


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarPairs:
    """Return all matching pairs of distinct sets, identifying each set by its smallest ``doc_id``.

    Rows are handled as in ``near_duplicate_groups``; those without words are left out of
    ``members``. Output is quadratic in cluster size, so prefer groups unless you need the pairs.
    """
    rows, sets, members, postings = _prepare_similarity_join(docs, similarity)
    singletons = members.withColumn("component", col("node"))
    links = _verified(
        _cross_component_pairs(singletons, postings, similarity), sets, similarity
    )
    set_ids = _min_id_per_key(rows.filter("size > 0"), "digest", "id")
    node_ids = (
        sets.select("node", "digest").join(set_ids, "digest").select("node", "id")
    )
    node_ids = frames.stored(node_ids, "names")
    links = frames.stored(links.select("left", "right", "jaccard"), "links")
    for side in ("left", "right"):
        links = skew.salted_lookup_join(links, node_ids.toDF(side, f"{side}_id"), side)
    sorted_ids = array_sort(array("left_id", "right_id"))
    rows_with_set_id = skew.salted_lookup_join(
        rows, set_ids.drop("count"), "digest", counts=set_ids
    )
    return SimilarPairs(
        links.select(
            sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id"), "jaccard"
        ),
        rows_with_set_id.select("doc_id", col("id").alias("representative_id")),
    )


def _min_id_per_key(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Return the minimum ``doc_id`` (aliased to ``name``) and the row ``count`` for each ``key``."""
    min_ids = rows.groupBy(key).agg(
        F.min("doc_id").alias(name), count("*").alias("count")
    )
    return frames.stored(min_ids, "names")


def _prepare_similarity_join(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, ...]:
    """Run steps 1 to 3 and return the row summaries, candidate sets, group members and postings."""
    texts = docs.select(frames.row_key(), frames.doc_id(), frames.text_or_empty())
    rows = frames.stored(_summarise_shingle_sets(texts, similarity), "rows")
    sets = frames.stored(_filter_candidate_sets(texts, rows, similarity), "sets")
    members, groups = _group_by_prefix(sets, similarity)
    return rows, sets, members, _build_postings(groups)


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``row_key, doc_id, size`` and an opaque binary ``component`` key for each row."""
    rows, sets, members, postings = _prepare_similarity_join(docs, similarity)
    leader_links = _verified(
        _leader_candidate_pairs(members, postings, similarity), sets, similarity
    )
    members = members.withColumn("component", col("node"))
    members = frames.stored(
        relabel(members, "component", connected_components(leader_links)), "members"
    )
    cross_links = _verified(
        _cross_component_pairs(members, postings, similarity), sets, similarity
    )
    component_edges = (
        cross_links.select("left_component", "right_component")
        .toDF("left", "right")
        .distinct()
    )
    members = relabel(members, "component", connected_components(component_edges))

    set_components = members.join(sets.select("node", "digest"), "node").select(
        "digest", "component"
    )
    non_empty = rows.filter(col("size") > 0)
    non_empty = skew.salted_lookup_join(
        non_empty, frames.stored(set_components.distinct(), "linked"), "digest", "left"
    )
    component = coalesce(col("component").cast("string").cast("binary"), "digest")
    empty = rows.filter(col("size") == 0).withColumn("component", col("row_key"))
    all_rows = non_empty.withColumn("component", component).unionByName(empty)
    return all_rows.select("row_key", "doc_id", "size", "component")


def _compute_set_digests(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each set's digest as two 64-bit halves. The first half is its short ``owner`` id."""
    digests = b"".join(map(xxh3_128_digest, np.split(hashes, offsets[1:-1])))
    return np.frombuffer(digests, np.int64).reshape(-1, 2)


def _summarise_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def summarise_batches(batches):
        for batch in ragged.slice_batches(batches):
            hashes, offsets = shingle_sets(batch["text"], similarity.width)
            digests = _compute_set_digests(hashes, offsets)
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "doc_id": batch["doc_id"],
                    "size": np.diff(offsets),
                    "digest": ragged.to_binary_array(
                        digests.ravel(), 2 * np.arange(len(offsets))
                    ),
                    "owner": digests[:, 0],
                }
            )

    schema = "row_key binary, doc_id long, size long, digest binary, owner long"
    return frames.map_batches(texts, summarise_batches, schema)


def _find_unique_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles and their owners, with ``_NO_OWNER`` for shared ones."""
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    is_run_start = ragged.run_starts(shingles)
    unique_owners = owners[is_run_start]
    unique_owners[
        np.cumsum(is_run_start)[ragged.run_starts(owners) & ~is_run_start] - 1
    ] = _NO_OWNER
    return shingles[is_run_start], unique_owners


def _count_private_shingles(
    texts: DataFrame, total_shingles: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return a lower bound on the number of shingles unique to each ``owner``."""
    sample_fraction = min(1, 1 - similarity.threshold + _PRIVATE_MARGIN)
    min_buckets = int(total_shingles * sample_fraction / _BUCKET_SHINGLES)
    num_buckets = max(4 * get_shuffle_partitions(texts.sparkSession), min_buckets)

    def bucket_shingles(batches):
        for batch in ragged.slice_batches(batches):
            hashes, offsets = shingle_sets(batch["text"], similarity.width)
            owners = np.repeat(
                _compute_set_digests(hashes, offsets)[:, 0], np.diff(offsets)
            )
            is_sampled = hashes >> 32 < sample_fraction * 2**32
            hashes, owners = _find_unique_owners(
                hashes[is_sampled] % (num_buckets << 32), owners[is_sampled]
            )
            bucket_ids, bucket_starts = np.unique(hashes >> 32, return_index=True)
            bucket_offsets = np.append(bucket_starts, len(hashes))
            yield pa.record_batch(
                {
                    "bucket": bucket_ids.astype(np.int64),
                    "shingles": ragged.to_binary_array(
                        hashes.astype(np.uint32), bucket_offsets
                    ),
                    "owners": ragged.to_binary_array(owners, bucket_offsets),
                }
            )

    def count_private_in_bucket(rows):
        shingles = ragged.get_string_buffers(rows["shingles"].combine_chunks())[0].view(
            np.uint32
        )
        owners = ragged.get_string_buffers(rows["owners"].combine_chunks())[0].view(
            np.int64
        )
        _, unique_owners = _find_unique_owners(shingles, owners)
        owners, counts = np.unique(
            unique_owners[unique_owners != _NO_OWNER], return_counts=True
        )
        return pa.table({"owner": owners, "private": counts})

    bucketed = frames.map_batches(
        texts, bucket_shingles, "bucket long, shingles binary, owners binary"
    )
    partial_counts = bucketed.groupBy("bucket").applyInArrow(
        count_private_in_bucket, "owner long, private long"
    )
    return partial_counts.groupBy("owner").agg(F.sum("private").alias("private"))


def _filter_candidate_sets(
    texts: DataFrame, rows: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node, digest, size, shingles`` for each distinct set not pruned by step 2."""
    total_shingles = rows.agg(F.sum("size")).first()[0] or 0
    rows_by_set = rows.filter(col("size") > 0).groupBy("owner", "digest", "size")
    set_stats = rows_by_set.agg(F.min("row_key").alias("row_key")).join(
        _count_private_shingles(texts.select("text"), total_shingles, similarity),
        "owner",
        "left",
    )
    may_share_prefix = zeroifnull("private") < similarity.prefix_length(col("size"))
    has_owner_collision = count("*").over(Window.partitionBy("owner")) > 1
    candidates = set_stats.withColumn(
        "open", may_share_prefix | has_owner_collision
    ).filter("open")
    candidates = frames.stored(candidates.select("row_key", "digest"), "chosen")

    def extract_shingles(batches):
        for batch in ragged.slice_batches(batches):
            hashes, offsets = shingle_sets(batch["text"], similarity.width)
            shingles = ragged.to_list_array(hashes.view(np.int64), offsets)
            yield pa.record_batch(
                {
                    "digest": batch["digest"],
                    "size": np.diff(offsets),
                    "shingles": shingles,
                }
            )

    candidate_texts = texts.join(frames.broadcast_if_small(candidates), "row_key")
    candidate_texts = frames.deduplicate_by_row_key(
        candidate_texts, rows.groupBy("row_key").count().filter("count > 1")
    )
    schema = "digest binary, size long, shingles array<long>"
    sets = frames.map_batches(
        candidate_texts.select("digest", "text"), extract_shingles, schema
    )
    return sets.withColumn("node", monotonically_increasing_id())


def _group_by_prefix(
    sets: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the group members (``node, leader``) and groups (``leader, size, private, prefix``).

    Private shingles sort first and never match, so only their count is stored.
    """
    exploded = sets.select("node", explode("shingles").alias("shingle"))
    shared_counts = frames.stored(
        exploded.groupBy("shingle").count().filter("count > 1"), "shingles"
    )
    log_frequency = floor(log2("count"))
    token = shiftleft(log_frequency, _HASH_BITS) + shiftrightunsigned(
        "shingle", 64 - _HASH_BITS
    )
    node_tokens = skew.salted_lookup_join(
        exploded, shared_counts, "shingle", counts=shared_counts
    ).groupBy("node")
    node_tokens = node_tokens.agg(sort_array(collect_list(token)).alias("tokens"))

    num_private = col("size") - F.size("tokens")
    num_indexed = (similarity.prefix_length(col("size")) - num_private).cast("int")
    prefixes = node_tokens.join(sets.select("node", "size"), "node").filter(
        num_indexed > 0
    )
    signature = struct(
        "size",
        num_private.alias("private"),
        F.slice("tokens", 1, num_indexed).alias("prefix"),
    )
    prefixes = prefixes.select("node", signature.alias("shape"))
    prefixes = frames.stored(
        prefixes.withColumn("group", md5(to_json("shape"))), "prefixes"
    )

    leader = F.min("node").alias("leader")
    signature = any_value("shape").alias("shape")
    groups = frames.stored(prefixes.groupBy("group").agg(leader, signature), "groups")
    members = skew.salted_lookup_join(
        prefixes.drop("shape"), groups.drop("shape"), "group"
    )
    return frames.stored(members.drop("group"), "members"), groups.select(
        "leader", "shape.*"
    )


def _build_postings(groups: DataFrame) -> DataFrame:
    """Build an inverted index with one row per group and prefix ``token``.

    ``rest`` is the number of shingles from that token onwards. ``usualness`` is the mean log
    frequency of the prefix. Among near-duplicates it is highest for the one with the fewest edits,
    which is the most likely to match the others.
    """
    log_frequency_sum = aggregate(
        "prefix", lit(0.0), lambda acc, token: acc + shiftright(token, _HASH_BITS)
    )
    scored = groups.withColumn(
        "usualness", log_frequency_sum / (col("private") + F.size("prefix"))
    )
    exploded = scored.select("*", posexplode("prefix").alias("position", "token"))
    num_remaining = col("size") - col("private") - col("position")
    return exploded.select(
        "token", "leader", "size", "usualness", num_remaining.alias("rest")
    )


def _prefix_columns(frame: DataFrame, side: str) -> DataFrame:
    non_key_columns = (name for name in frame.columns if name not in _MEETING_KEYS)
    return frame.withColumnsRenamed(
        {name: f"{side}_{name}" for name in non_key_columns}
    )


def _passes_pair_filters(similarity: SimilarityConfig) -> Column:
    """Check the length and position filters, assuming this is the pair's first shared token."""
    max_overlap = least("left_rest", "right_rest")
    return similarity.reached(max_overlap, col("left_size"), col("right_size"))


def _leader_candidate_pairs(
    members: DataFrame, postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each set with its leader and, per token, the leader with the highest ``usualness``."""
    central_group = F.max(struct("usualness", "size", "leader", "rest")).alias("centre")
    token_stats = postings.groupBy("token").agg(
        central_group, count("*").alias("count")
    )
    token_stats = frames.stored(token_stats.filter("count > 1"), "centres")
    centres = _prefix_columns(token_stats.select("token", "centre.*"), "right")
    joined = skew.salted_lookup_join(
        _prefix_columns(postings, "left"), centres, "token", counts=token_stats
    )
    group_pairs = (
        joined.filter(_passes_pair_filters(similarity))
        .select("left_leader", "right_leader")
        .distinct()
    )
    expanded = skew.salted_lookup_join(
        members, group_pairs.toDF("leader", "centre"), "leader"
    ).drop("leader")
    pairs = (
        members.select("node", "leader").union(expanded).toDF("left_node", "right_node")
    )
    return pairs.filter(col("left_node") != col("right_node")).distinct()


def _cross_component_pairs(
    members: DataFrame, postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all pairs of sets from different components whose groups pass the filters."""
    group_components = members.select("leader", "component").distinct()
    entries = postings.drop("usualness").join(group_components, "leader")
    token_stats = entries.groupBy("token", "component").count().groupBy("token")
    main_component = max_by("component", "count").alias("main")
    token_stats = token_stats.agg(
        main_component, F.sum("count").alias("count"), count("*").alias("sides")
    )
    token_stats = frames.stored(token_stats.filter("sides > 1").drop("sides"), "tokens")
    entries = skew.salted_lookup_join(
        entries, token_stats.drop("count"), "token", counts=token_stats
    )
    entries = frames.stored(entries, "entries")

    # In the smaller set, the first shared token must occur early enough to match an equal-size set.
    early_entries = entries.filter(
        similarity.reached(col("rest"), col("size"), col("size"))
    )
    # Groups outside the token's main component join all groups; those inside only join outside ones.
    is_outside = col("component") != col("main")
    join_flags = when(is_outside, lit([True, False])).otherwise(lit([True]))
    smaller = _prefix_columns(
        early_entries.withColumn("outside", explode(join_flags)), "left"
    )
    larger = _prefix_columns(entries.withColumn("outside", is_outside), "right")

    def sort_key(side: str) -> Column:
        return array(*(f"{side}_{name}" for name in ("size", "leader", "component")))

    joined = skew.salted_grid_join(smaller, larger, _MEETING_KEYS).filter(
        (col("left_component") != col("right_component"))
        & _passes_pair_filters(similarity)
        & (sort_key("left") < sort_key("right"))
    )
    left_keys = ["left_leader", "left_component"]
    right_keys = ["right_leader", "right_component"]
    group_pairs = frames.stored(
        joined.select(*left_keys, *right_keys).distinct(), "pairs"
    )
    left_expanded = skew.salted_grid_join(
        group_pairs, _prefix_columns(members, "left"), left_keys
    )
    return skew.salted_grid_join(
        left_expanded, _prefix_columns(members, "right"), right_keys
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep pairs whose full sets meet the threshold, renaming the nodes to ``left, right``."""
    pairs = frames.stored(pairs, "pairs")
    nodes = pairs.select(
        explode(array("left_node", "right_node")).alias("node")
    ).distinct()
    candidate_sets = sets.drop("digest").join(
        frames.broadcast_if_small(nodes), "node", "left_semi"
    )
    joined = pairs
    for side in ("left", "right"):
        counts = pairs.groupBy(f"{side}_node").count()
        joined = skew.salted_lookup_join(
            joined, _prefix_columns(candidate_sets, side), f"{side}_node", counts=counts
        )
    overlap = F.size(array_intersect("left_shingles", "right_shingles"))
    links = joined.filter(
        similarity.reached(overlap, col("left_size"), col("right_size"))
    )
    links = links.withColumn(
        "jaccard", overlap / (expr("left_size + right_size") - overlap)
    )
    return links.withColumnsRenamed({"left_node": "left", "right_node": "right"})
