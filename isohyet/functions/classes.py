"""Event classes, and expressions over a ``probability`` array in class order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    forall,
    get,
    isnan,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    transform,
)

# Event classes by index.
CLASS_NAMES = ("Normal", "Drought", "Flood", "Heatwave", "Cold")
CLASS_COUNT = len(CLASS_NAMES)
PROBABILITY_COLUMNS = tuple(f"p_{name.lower()}" for name in CLASS_NAMES)


def class_name(index: Column) -> Column:
    """Map a class index to its name, or to ``Class_<index>`` if unknown. Nulls propagate."""
    known_name = get(lit(list(CLASS_NAMES)), index)
    return coalesce(known_name, concat(lit("Class_"), index.cast("string")))


def has_all_probabilities() -> Column:
    return (size("probability") == CLASS_COUNT) & forall(
        "probability", lambda p: p.isNotNull() & ~isnan(p)
    )


def most_likely_class() -> Column:
    """Return the argmax of ``probability``, breaking ties by lowest index."""
    return (array_position("probability", array_max("probability")) - 1).cast("int")


def probability_columns() -> list[Column]:
    """Expand ``probability`` into one column per class, ``p_normal`` to ``p_cold``."""
    return [
        col("probability")[i].alias(name) for i, name in enumerate(PROBABILITY_COLUMNS)
    ]


def probabilities_by_name() -> Column:
    return map_from_arrays(lit(list(CLASS_NAMES)), "probability")


def top_events(k: int) -> Column:
    """Return the top ``k`` (event_type, probability) structs, descending, ties in class order."""
    ranked = sort_array(
        transform(
            "probability", lambda p, i: struct(p.alias("p"), (-i).alias("earlier"))
        ),
        asc=False,
    )
    return transform(
        F.slice(ranked, 1, k),
        lambda entry: struct(
            class_name(-entry["earlier"]).alias("event_type"),
            entry["p"].alias("probability"),
        ),
    )
