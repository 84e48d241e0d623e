"""Row-level cleaning. Each operator is a projection or filter and needs no shuffle."""

from collections.abc import Collection, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    TimestampType,
)

from wardset.functions.columns import named, select_columns
from wardset.functions.numbers import (
    MAX_FLOAT_REPR_LENGTH,
    matches_float_repr,
    matches_numeric_value,
    nan_to_null,
    parse_number,
)
from wardset.functions.times import parse_timestamp

NumericMatch = Literal["text", "value"]

_FLOATS = (FloatType, DoubleType)


def drop_columns(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Drop columns by case-sensitive name. ``DataFrame.drop`` is case-insensitive."""
    if set(names).isdisjoint(df.columns):
        return df
    return select_columns(df, [column for column in df.columns if column not in names])


def standardize_names(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Lowercase the column names that match one of the lowercase ``names``, ignoring case."""
    columns = [
        column.lower() if column.lower() in names else column for column in df.columns
    ]
    return df if columns == df.columns else df.toDF(*columns)


def canonicalize_key(df: DataFrame, key: str) -> DataFrame:
    """Find the ``key`` column case-insensitively, lowercase its name and move it to the end."""
    key = key.lower()
    df = standardize_names(df, [key])
    if df.columns.count(key) != 1:
        raise ValueError(f"Expected exactly one column named {key}, found {df.columns}")
    return select_columns(
        df, [*(column for column in df.columns if column != key), key]
    )


def normalize_types(
    df: DataFrame, keys: Collection[str] = (), fill: Collection[str] = ()
) -> DataFrame:
    """Cast all integer columns to long, and fill nulls with 0 in those not listed in ``keys``.

    Floating-point columns have nulls and NaN replaced with 0 only if listed in ``fill``.
    """
    replacements = {}
    for field in df.schema:
        name, data_type = field.name, field.dataType
        if isinstance(data_type, IntegralType) and name not in keys:
            replacements[name] = coalesce(named(name), lit(0)).cast("long")
        elif isinstance(data_type, IntegralType) and data_type != LongType():
            replacements[name] = named(name).cast("long")
        elif isinstance(data_type, _FLOATS) and name in fill:
            replacements[name] = coalesce(
                nan_to_null(named(name)), lit(0).cast(data_type)
            )
    return _replace_columns(df, replacements)


def coerce_timestamps(
    df: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Convert strings, dates and timestamps to ``timestamp_ntz``; invalid strings become null.

    By default this applies to all columns with ``time`` or ``date`` in their name. Numeric
    columns such as ``candidate_id`` are left unchanged.
    """
    if columns is None:
        columns = [
            name
            for name in df.columns
            if "time" in name.lower() or "date" in name.lower()
        ]
    replacements = {}
    for name in columns:
        data_type = df.schema[name].dataType
        if isinstance(data_type, StringType):
            replacements[name] = parse_timestamp(named(name))
        elif isinstance(data_type, (DateType, TimestampType)):
            replacements[name] = named(name).cast("timestamp_ntz")
    return _replace_columns(df, replacements)


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as doubles; values that are not decimal numbers become null."""
    return _replace_columns(df, {name: parse_number(named(name)) for name in columns})


def replace_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [
        field.name for field in df.schema if isinstance(field.dataType, _FLOATS)
    ]
    return _replace_columns(
        df, {name: nan_to_null(named(name)) for name in float_columns}
    )


def filter_numeric_events(
    df: DataFrame, text: str, number: str, match: NumericMatch = "text"
) -> DataFrame:
    """Keep rows where the ``text`` column matches the ``number`` column, then drop ``text``.

    With ``match="text"`` the text must equal the number's float representation, so ``80.0``
    matches and ``80`` does not. With ``match="value"`` any decimal representation matches.
    """
    raw_text = named(text)
    value = named(number).cast("double")
    if match == "text":
        # The cheap predicates are pushed down to the scan; the exact check cannot be pushed down.
        prefilter = value.isNotNull() & (
            octet_length(raw_text) <= MAX_FLOAT_REPR_LENGTH
        )
        numeric_events = df.where(prefilter).where(matches_float_repr(raw_text, value))
    elif match == "value":
        numeric_events = df.where(matches_numeric_value(raw_text, value))
    else:
        raise ValueError(f"match must be 'text' or 'value', not {match!r}")
    return drop_columns(numeric_events, [text])


def _replace_columns(df: DataFrame, replacements: Mapping[str, Column]) -> DataFrame:
    """Replace the given columns, preserving their position and metadata."""
    result = df.withColumns(dict(replacements)) if replacements else df
    for name in replacements:
        if df.schema[name].metadata:
            result = result.withMetadata(name, df.schema[name].metadata)
    return result
