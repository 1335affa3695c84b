"""Declared schemas of the input tables, and the names and order of the model features."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

READING_KEY = ("station_id", "date", "element")
DAY_KEY = ("station_id", "date")
MONTH_KEY = ("year", "month")

COORDINATES = ("latitude", "longitude")
MEASURES = ("tmax", "tmin", "prcp")

# Rolling window lengths, per-window aggregations and lag offsets, in feature order.
WINDOW_LENGTHS = (7, 14, 30)
ROLLING_STATISTICS = (
    ("tmax", "mean"),
    ("tmax", "max"),
    ("tmin", "mean"),
    ("tmin", "min"),
    ("prcp", "sum"),
    ("prcp", "mean"),
)
LAGS = (1, 3, 7)
LAGGED_MEASURES = ("tmax", "prcp")


def rolling_name(measure: str, length: int, statistic: str) -> str:
    return f"{measure}_rolling_{length}d_{statistic}"


def lag_name(measure: str, lag: int) -> str:
    return f"{measure}_lag_{lag}d"


ROLLING_FEATURES = tuple(
    rolling_name(measure, length, statistic)
    for length in WINDOW_LENGTHS
    for measure, statistic in ROLLING_STATISTICS
)
LAG_FEATURES = tuple(
    lag_name(measure, lag) for lag in LAGS for measure in LAGGED_MEASURES
)
ANOMALY_FEATURES = ("tmax_anomaly", "tmin_anomaly")
CALENDAR_FEATURES = ("month", "day_of_year", "season")
FEATURES = (
    *COORDINATES,
    *MEASURES,
    *ROLLING_FEATURES,
    *LAG_FEATURES,
    *ANOMALY_FEATURES,
    *CALENDAR_FEATURES,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


OBSERVATIONS = _build_schema(
    station_id=StringType(),
    date=StringType(),
    element=StringType(),
    value=IntegerType(),
    mflag=StringType(),
    qflag=StringType(),
    sflag=StringType(),
    obs_time=StringType(),
)

STATIONS = _build_schema(
    station_id=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    elevation=DoubleType(),
    state=StringType(),
    name=StringType(),
    gsn_flag=StringType(),
    hcn_flag=StringType(),
    wmo_id=StringType(),
)

TABLES = {
    "observations": OBSERVATIONS,
    "stations": STATIONS,
    "observation_lines": _build_schema(file_year=IntegerType(), line=StringType()),
    "station_lines": _build_schema(line=StringType()),
    "station_days": _build_schema(
        station_id=StringType(),
        date=DateType(),
        **{name: DoubleType() for name in (*COORDINATES, *MEASURES)},
    ),
    "rain_grid": _build_schema(
        date=DateType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
        precipitation_mm=DoubleType(),
    ),
    "labelled_days": _build_schema(
        example_id=LongType(),
        station_id=StringType(),
        date=DateType(),
        **{
            name: IntegerType() if name in CALENDAR_FEATURES else DoubleType()
            for name in FEATURES
        },
        extreme_event=IntegerType(),
    ),
    "score_requests": _build_schema(
        request_id=LongType(),
        received_at=TimestampType(),
        station_id=StringType(),
        features=MapType(StringType(), DoubleType()),
    ),
    "batch_bodies": _build_schema(
        batch_id=LongType(), received_at=TimestampType(), body=StringType()
    ),
    "model_scores": _build_schema(
        score_id=LongType(),
        model_name=StringType(),
        model_version=StringType(),
        station_id=StringType(),
        date=DateType(),
        label=IntegerType(),
        probability=ArrayType(DoubleType()),
    ),
    "country_names": _build_schema(
        country_code=StringType(), country_name=StringType()
    ),
}
