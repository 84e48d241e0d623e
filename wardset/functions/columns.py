"""Helpers for quoting, selecting and sorting columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so dots, spaces and backticks are read literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name."""
    return expr(quoted(name))


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by their literal names, in the given order."""
    return df.selectExpr(*map(quoted, names))


def nulls_last(value: Column) -> list[Column]:
    """Return sort keys for use in a struct that order ``value`` ascending with nulls last."""
    return [isnull(value), value]
