"""Strict parsers for text fields. Malformed input becomes null and never fails a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, last_day, lit, make_date, octet_length, when


def parse_eight_digits(text: Column) -> Column:
    """Parse exactly eight digits as an integer; other input gives a negative value or null.

    With a 1 prepended, eight characters parse as a nine-digit number only if all are digits.
    """
    prefixed = concat(lit("1"), text).try_cast("int")
    return when(octet_length(text) == 8, prefixed - 100_000_000)


def date_from_yyyymmdd(number: Column) -> Column:
    """Convert a yyyyMMdd integer to a date, or null if the date is invalid."""
    year = (number / 10_000).cast("int")
    month = (number / 100).cast("int") % 100
    day = number % 100
    days_in_month = F.day(last_day(make_date(year, month, lit(1))))
    parsed_date = when(day.between(1, days_in_month), make_date(year, month, day))
    return when((year > 0) & month.between(1, 12), parsed_date)


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign. Unlike a plain cast, this rejects padding."""
    return when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number. Unlike a plain cast, this rejects values such as 'NaN' and 'inf'."""
    return when(
        text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), text.try_cast("double")
    )
