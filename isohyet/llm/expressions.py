"""Array expression helpers built on Spark's higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    get,
    greatest,
    lit,
    log2,
    sequence,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element evaluation in lambdas."""
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def binary_search_strides(size: Column) -> Column:
    """Return the powers of two up to ``size`` in descending order."""
    max_exponent = log2(greatest(size, lit(1)) + 0.5).cast("int")
    exponents = sequence(max_exponent, lit(0), lit(-1))
    return transform(
        exponents, lambda exponent: call_function("shiftleft", lit(1), exponent)
    )


def count_below(sorted_array: Column, target: Column, strides: Column) -> Column:
    """Count elements below ``target`` by binary search, using ``binary_search_strides``."""

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, count + stride - 1) < target, count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), advance)


def concat_bytes(values: Column) -> Column:
    """Concatenate an array of binary values in linear time. The casts preserve the bytes."""
    return array_join(values.cast("array<string>"), "").cast("binary")
