"""Helpers for building small reports that include every expected row, even for empty input."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, lit, named_struct


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column with one row per mapping of names to expressions or literals."""
    structs = (named_struct(*map(lit, chain(*row.items()))) for row in rows)
    return inline(array(*structs))


def with_empty_groups(counts: DataFrame, groups: Mapping[str, Sequence]) -> DataFrame:
    """Return ``counts`` for every combination of ``groups``, filling missing counts with 0."""
    grid = counts.sparkSession.range(1, numPartitions=1).select()
    for name, values in groups.items():
        grid = grid.withColumn(name, explode(lit(list(values))))
    return grid.join(counts, list(groups), "left").fillna(0)
