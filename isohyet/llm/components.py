"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from isohyet.llm import frames, skew

_CANDIDATE_ENDPOINTS = (["right"], ["left"], ["left", "right"])


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their component labels. Unlabelled nodes are unchanged."""
    label_lookup = labels.select(
        col("node").alias(column), col("component").alias("new_label")
    )
    joined = skew.salted_lookup_join(df, label_lookup, column, "left")
    return joined.withColumn(column, coalesce("new_label", column)).drop("new_label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` (a representative node) for edges ``left, right``.

    In each round, a node takes the minimum of its own and its neighbours' labels under a new random
    ordering. Nodes with the same label are contracted, so the graph shrinks by a steady factor.
    Two of every three rounds take candidates from only one endpoint, which collapses a star in one
    step. High-degree nodes cause no skew, since their neighbours are aggregated before the shuffle.
    """
    edges = frames.stored(edges.select("left", "right"), "links")
    label_history = []
    while not edges.isEmpty():
        endpoints = array("left", "right")
        candidate_labels = array(*_CANDIDATE_ENDPOINTS[len(label_history) % 3])
        candidates = edges.select(
            explode(endpoints).alias("node"), explode(candidate_labels).alias("name")
        )
        min_label = min_by("name", xxhash64(lit(len(label_history)), "name")).alias(
            "component"
        )
        label_history.append(
            frames.stored(candidates.groupBy("node").agg(min_label), "names")
        )
        contracted = relabel(
            relabel(edges, "left", label_history[-1]), "right", label_history[-1]
        )
        remaining_edges = contracted.filter(col("left") != col("right"))
        edges = frames.stored(remaining_edges.distinct(), "links")
    if not label_history:
        return edges.toDF("node", "component")

    labels = label_history.pop()
    for round_labels in reversed(label_history):
        labels = relabel(round_labels, "component", labels)
    return labels.select("node", "component")
