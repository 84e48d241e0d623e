"""Column expressions for floating-point numbers and numeric strings."""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    isnan,
    java_method,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    when,
)

# Maximum length of a double's string representation, e.g. -1.2345678901234567e-100.
MAX_FLOAT_REPR_LENGTH = 24

# Possessive quantifiers prevent backtracking, so matching stays linear on long free-text values.
_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)
_FIXED_REPR_PATTERN = r"\A-?(?:0|[1-9][0-9]*+)\.(?:0|[0-9]*[1-9])\z"
_SCIENTIFIC_REPR_PATTERN = (
    r"\A-?[1-9](?:\.[0-9]*[1-9])?e[+-](?:0[1-9]|[1-9][0-9]{1,2})\z"
)

# The JVM always prints at least two digits, but some of these doubles need only one.
_SMALLEST_SUBNORMALS = [step * math.ulp(0.0) for step in range(-20, 21) if step]


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(number), number)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or not finite.

    Stricter than a cast, which also accepts ``98.6F``, ``NaN`` and hexadecimal floats.
    """
    return nullif(nullif(_parse_decimal(text), lit(math.inf)), lit(-math.inf))


def matches_numeric_value(text: Column, number: Column) -> Column:
    """Check whether ``text`` equals the finite ``number`` in any decimal form: 80, 80.00 or 8e1."""
    return (F.abs(number) < math.inf) & (_parse_decimal(text) == number)


def matches_float_repr(text: Column, number: Column) -> Column:
    """Check whether ``text`` is exactly Python's ``repr`` of ``number``: 80.0, 0.0001 or 1e-05.

    Spark formats doubles in a different notation and, before Java 19, sometimes with extra
    digits. The string is therefore validated directly: it must have the expected format,
    round-trip to the number and have no redundant digits.
    """
    magnitude = F.abs(number)
    is_fixed = (magnitude >= 1e-4) & (magnitude < 1e16)
    matches_format = when(is_fixed, text.rlike(_FIXED_REPR_PATTERN)).otherwise(
        text.rlike(_SCIENTIFIC_REPR_PATTERN)
    )
    return (
        when(number == 0, text == number.cast("string"))
        .when(number == math.inf, text == "inf")
        .when(number == -math.inf, text == "-inf")
        .when(
            matches_format & (text.try_cast("double") == number),
            _is_shortest_repr(text, number),
        )
        .otherwise(False)
    )


def _parse_decimal(text: Column) -> Column:
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def _is_shortest_repr(text: Column, number: Column) -> Column:
    """Check whether ``text``, known to parse to ``number``, is its shortest and closest form."""
    magnitude = F.abs(number)
    # Fast path for nearly all rows: decimals of up to 15 digits map to distinct normal doubles.
    is_unambiguous = (octet_length(text) <= 16) & (magnitude >= sys.float_info.min)
    # Jackson, which ships with Spark, prints the shortest representation on every Java version.
    shortest_repr = java_method(
        lit("com.fasterxml.jackson.core.io.NumberOutput"),
        lit("toString"),
        number,
        lit(True),
    )
    return (
        when(is_unambiguous, True)
        .when(
            magnitude <= _SMALLEST_SUBNORMALS[-1],
            text.isin([repr(x) for x in _SMALLEST_SUBNORMALS]),
        )
        .otherwise(_significant_digits(text) == _significant_digits(shortest_repr))
    )


def _significant_digits(text: Column) -> Column:
    return btrim(regexp_replace(text, "[eE].*|[-.]", ""), lit("0"))
