"""Validate scoring requests, align their features, and parse JSON batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode_outer,
    get,
    isnan,
    lit,
    map_contains_key,
    map_filter,
    map_keys,
    map_values,
    schema_of_variant,
    size,
    struct,
    substring_index,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)

from isohyet.functions.numeric import nan_to_null
from isohyet.schemas import FEATURES
from isohyet.session import ALLOW_DUPLICATE_JSON_KEYS_CONF

# Features that every request must include, in validation order.
REQUIRED_FEATURES = ("tmax", "tmin", "prcp", "latitude", "longitude")
MAX_BATCH_ITEMS = 1000
UNKNOWN = "unknown"


def request_error(station_id: Column, features: Column) -> Column:
    """Return the first validation error for a station ID and feature map, or null if valid."""
    has_invalid_value = exists(
        map_values(features), lambda value: value.isNull() | isnan(value)
    )
    return coalesce(
        when(station_id.isNull(), "station_id"),
        when(features.isNull() | has_invalid_value, "features"),
        *(when(~map_contains_key(features, name), name) for name in REQUIRED_FEATURES),
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add an ``error`` column with the first validation error, and a ``valid`` flag."""
    validated = requests.withColumn(
        "error", request_error(col("station_id"), col("features"))
    )
    return validated.withColumn("valid", col("error").isNull())


def align_features(
    requests: DataFrame, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Convert the ``features`` map to an array in model order; zero-fill and count missing values."""
    valid_features = map_filter(
        "features",
        lambda name, value: name.isin(*feature_names) & nan_to_null(value).isNotNull(),
    )
    values = (zeroifnull(col("features")[name]) for name in feature_names)
    filled_count = len(feature_names) - zeroifnull(array_size(map_keys("features")))
    return requests.withColumn("features", valid_features).withColumns(
        {"features": array(*values), "filled_count": filled_count}
    )


def explode_batches(batches: DataFrame, max_items: int = MAX_BATCH_ITEMS) -> DataFrame:
    """Explode each JSON ``body`` into one row per item, with its ``position`` and first ``error``.

    A malformed, empty or oversized batch yields a single row with the error 'body' or 'size'.
    """
    items = _parse_batches(batches, max_items).select("*", explode_outer("items"))
    error = coalesce("fault", "col.error").alias("error")
    return items.select(
        "batch_id", "col.position", "col.station_id", "col.features", error
    )


def validate_batches(batches: DataFrame, max_items: int = MAX_BATCH_ITEMS) -> DataFrame:
    """Return one row per batch with ``accepted``, the first ``error`` and that item's ``position``.

    Any error rejects the entire batch. Only accepted batches retain their ``items``.
    """
    first_invalid_item = get(
        F.filter("items", lambda item: item["error"].isNotNull()), 0
    )
    error = coalesce("fault", "faulty.error")
    return (
        _parse_batches(batches, max_items)
        .withColumn("faulty", first_invalid_item)
        .select(
            "batch_id",
            error.isNull().alias("accepted"),
            error.alias("error"),
            "faulty.position",
            when(error.isNull(), col("items")).otherwise(array()).alias("items"),
        )
    )


def _parse_batches(batches: DataFrame, max_items: int) -> DataFrame:
    """Parse bodies as variants to preserve JSON types, so ``"31.5"`` is not read as a number."""
    if batches.sparkSession.conf.get(ALLOW_DUPLICATE_JSON_KEYS_CONF) != "true":
        raise ValueError(
            f"JSON batches need a session with {ALLOW_DUPLICATE_JSON_KEYS_CONF} set to true"
        )
    # Spark ignores text after the first JSON value. Append a sentinel to detect it: trailing text
    # either fails to parse or displaces the sentinel.
    sentinel = xxhash64("body")
    wrapped_body = try_parse_json(
        concat(lit("["), "body", lit(","), sentinel, lit("]"))
    )
    has_sentinel = try_variant_get("sealed", "$[1]", "long") == col("seal")
    raw_items = when(
        has_sentinel, try_variant_get("sealed", "$[0].predictions", "array<variant>")
    )
    batch_error = when(col("items").isNull(), "body").when(
        ~size("items").between(1, max_items), "size"
    )

    def parse_item(item: Column, position: Column) -> Column:
        raw_features = try_variant_get(item, "$.features", "map<string,variant>")
        return struct(
            position.alias("position"),
            _json_string(try_variant_get(item, "$.station_id", "variant")).alias(
                "station_id"
            ),
            transform_values(raw_features, lambda _, value: _json_number(value)).alias(
                "features"
            ),
        )

    def validate_item(item: Column) -> Column:
        return item.withField(
            "error", request_error(item["station_id"], item["features"])
        )

    items = when(
        col("fault").isNull(), transform(transform("items", parse_item), validate_item)
    )
    return (
        batches.select("batch_id", sentinel.alias("seal"), wrapped_body.alias("sealed"))
        .select("batch_id", raw_items.alias("items"))
        .withColumn("fault", batch_error)
        .withColumn("items", items)
    )


def _json_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def _json_number(value: Column) -> Column:
    type_name = substring_index(schema_of_variant(value), "(", 1)
    return when(type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("double"))


def regroup_batches(items: DataFrame, *response_cols: str) -> DataFrame:
    """Collect each batch's ``answers`` in position order. Oversized batches are never exploded."""
    responses = array_sort(
        collect_list(struct("position", *response_cols)),
        lambda a, b: a["position"] - b["position"],
    )
    return items.groupBy("batch_id").agg(responses.alias("answers"))
