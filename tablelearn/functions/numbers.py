"""Column expressions for validating and parsing numeric values."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    get,
    lit,
    size,
    try_divide,
    when,
)

from tablelearn.functions.columns import ColumnLike, column

# An optional sign, ASCII digits, and an optional fractional part.
NUMERIC_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def is_finite(value: ColumnLike) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise.

    The upper bound also excludes NaN because Spark orders NaN above infinity.
    """
    value = column(value)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), column(value))


def is_finite_vector(vector: ColumnLike, length: int) -> Column:
    """Check that an array contains exactly ``length`` elements, all finite."""
    vector = column(vector)
    element_checks = (is_finite(get(vector, i)) for i in range(length))
    return all_of([vector.isNotNull(), size(vector) == length, *element_checks])


def is_numeric_text(text: ColumnLike) -> Column:
    """Check for a plain decimal string. Unlike a cast, reject exponents, ``NaN`` and ``1d``."""
    return column(text).rlike(NUMERIC_PATTERN)


def parse_number(text: ColumnLike) -> Column:
    """Parse a plain decimal string as a double, returning null for any other string."""
    return when(is_numeric_text(text), column(text).try_cast("double"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def array_argmax(vector: ColumnLike) -> Column:
    """Return the zero-based index of an array's largest element, taking the first on ties."""
    vector = column(vector)
    return (array_position(vector, array_max(vector)) - 1).cast("int")
