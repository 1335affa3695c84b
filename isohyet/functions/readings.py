"""Unit conversion, quality checks and range checks for individual readings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, when

TEMPERATURE_ELEMENTS = ("TMAX", "TMIN", "TAVG")

# Elements that are archived in tenths of a degree Celsius or of a millimetre.
UNIT_DIVISORS = dict.fromkeys(("TMAX", "TMIN", "TAVG", "PRCP", "SNOW", "SNWD"), 10.0)

# Plausible temperature ranges in degrees Celsius, globally and within the study area.
GLOBAL_TEMPERATURE_RANGE = (-90.0, 60.0)
AREA_TEMPERATURE_RANGE = (-20.0, 55.0)


def converted_value(divisors: Mapping[str, float] = UNIT_DIVISORS) -> Column:
    """Convert ``value`` to its element's standard unit. Elements with no divisor are not scaled."""
    converted = col("value").cast("double")
    for divisor in set(divisors.values()):
        elements = [element for element in divisors if divisors[element] == divisor]
        scaled = when(col("element").isin(elements), col("value") / divisor)
        converted = scaled.otherwise(converted)
    return converted


def passed_quality() -> Column:
    """Check that the source set no quality flag. The result is never null."""
    return col("qflag").isNull() | (col("qflag") == "")


def temperature_outside(bounds: tuple[float, float]) -> Column:
    """Check whether a converted reading is a temperature outside the inclusive ``bounds``."""
    return col("element").isin(*TEMPERATURE_ELEMENTS) & ~col("value_converted").between(
        *bounds
    )
