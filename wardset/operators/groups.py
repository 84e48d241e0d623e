"""Select one row or value per group.

These operators use aggregates rather than window functions. Partial aggregation reduces each
partition before the shuffle, so skewed groups add no extra cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, min_by, struct

from wardset.functions.columns import named, nulls_last


def first_row(columns: Sequence[str], order_by: Sequence[Column]) -> Column:
    """Aggregate to a struct of ``columns`` from the first row by ``order_by``, nulls first."""
    return min_by(struct(*map(named, columns)), struct(*order_by))


def earliest_per_group(
    df: DataFrame, key: str, order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per ``key``, nulls first. ``order_by`` should end with a tiebreaker."""
    return (
        df.groupBy(key)
        .agg(first_row(df.columns, order_by).alias("_row"))
        .select("_row.*")
    )


def latest_per_entity(
    df: DataFrame, key: str, sequence_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``sequence_col`` value for each ``key``.

    Ties are broken by ``tiebreakers`` in ascending order. Nulls sort last in every column.
    """
    order_by = [-named(sequence_col), *map(named, tiebreakers)]
    return earliest_per_group(
        df, key, [sort_key for column in order_by for sort_key in nulls_last(column)]
    )


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of ``key`` as 64-bit integers."""
    return df.select(col(key).cast("long")).where(col(key).isNotNull()).distinct()
