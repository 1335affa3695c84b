"""Calendar expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, make_date


def season(month: Column) -> Column:
    """Return the season, from 1 (Dec-Feb) to 4 (Sep-Nov), regardless of hemisphere."""
    return (floor(month % 12 / 3) + 1).cast("int")


def month_start() -> Column:
    """Return the first day of the row's ``year`` and ``month``."""
    return make_date("year", "month", lit(1))
