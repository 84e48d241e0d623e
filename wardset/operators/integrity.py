"""Referential integrity checks and enforcement."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from wardset.operators.annotations import table_keys
from wardset.operators.joins import filter_by_known_keys, lookup_join, stack_tables
from wardset.session import map_concurrently
from wardset.sources.workspace import checkpoint_table


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``child.key`` to ``parent.parent_key``, which defaults to ``key``."""

    child: str
    key: str
    parent: str
    parent_key: str | None = None

    @property
    def target(self) -> str:
        return self.parent_key or self.key


def drop_orphans(
    child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None
) -> DataFrame:
    """Return the rows of ``child`` whose key is non-null and exists in ``parent``."""
    return filter_by_known_keys(child, {key: parent.select(parent_key or key)})


def integrity_report(
    child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None
) -> DataFrame:
    """Summarize in one row what ``drop_orphans`` would keep and drop. Only keys are shuffled."""
    key_counts = child.groupBy(key).agg(count("*").alias("_rows"))
    joined = key_counts.join(
        _distinct_parent_keys(parent, parent_key or key, key), key, "left"
    )
    is_null = col(key).isNull()
    has_parent = _has_parent(key)
    return joined.agg(
        _count_rows_where(lit(True)).alias("rows_before"),
        _count_rows_where(has_parent).alias("rows_after"),
        _count_rows_where(~has_parent).alias("rows_dropped"),
        _count_rows_where(is_null).alias("null_keys"),
        count_if(~is_null & ~has_parent).alias("missing_parents"),
    )


def cascade_drop_orphans(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    save: Callable[[str, DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    """Drop orphaned rows, cascading to child tables until all foreign keys are satisfied.

    ``save`` is called once per table and returns the saved DataFrame. Tables are processed in
    topological order, parents first, so one pass suffices unless the foreign keys form a cycle.
    """
    spark = next(iter(tables.values())).sparkSession
    table_fks = {
        name: [fk for fk in foreign_keys if fk.child == name] for name in tables
    }
    current, pending = dict(tables), list(tables)

    def drop_table_orphans(name: str) -> DataFrame:
        df, parent_keys = current[name], {}
        for fk in table_fks[name]:
            if fk.key in parent_keys:
                df = filter_by_known_keys(df, parent_keys)
                parent_keys = {}
            parent_keys[fk.key] = current[fk.parent].select(fk.target)
        return filter_by_known_keys(df, parent_keys)

    def filter_and_save(names: list[str]) -> None:
        saved = map_concurrently(
            spark, lambda name: save(name, drop_table_orphans(name)), names
        )
        current.update(saved)

    while ready := [
        name
        for name in pending
        if all(fk.parent not in pending for fk in table_fks[name])
    ]:
        filter_and_save(ready)
        pending = [name for name in pending if name not in ready]

    # The remaining tables are in or downstream of a cycle. Filter until the row count converges.
    previous_count = None
    while (
        row_count := sum(current[name].count() for name in pending)
    ) != previous_count:
        previous_count = row_count
        for name in pending:
            current[name] = checkpoint_table(drop_table_orphans(name))
    filter_and_save(pending)
    return current


def validate_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each table that violate its annotated key and time column constraints.

    A foreign key is checked only if the referenced table is in ``tables``.
    """
    return stack_tables(
        {name: _count_violations(tables[name], tables) for name in tables}, "table_name"
    )


def _count_violations(df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    keys = table_keys(df)
    is_time_null = col(keys.time_column).isNull() if keys.time_column else lit(False)
    parents = {
        key: tables[name] for key, name in keys.foreign_keys.items() if name in tables
    }
    key_columns = sorted({keys.primary_key, *parents} - {None})
    key_counts = df.groupBy(*key_columns).agg(
        count("*").alias("_rows"), count_if(is_time_null).alias("_untimed")
    )
    for key, parent in parents.items():
        key_counts = lookup_join(
            key_counts,
            _distinct_parent_keys(parent, table_keys(parent).primary_key, key),
            [key],
        )

    is_orphan = reduce(or_, (~_has_parent(key) for key in parents), lit(False))
    row_count = _count_rows_where(lit(True))
    distinct_count = count_distinct(keys.primary_key) if keys.primary_key else row_count
    return key_counts.agg(
        row_count.alias("row_count"),
        (row_count - distinct_count).alias("duplicate_key_rows"),
        _count_rows_where(is_orphan).alias("dangling_rows"),
        coalesce(F.sum("_untimed"), lit(0)).alias("untimed_rows"),
    )


def _distinct_parent_keys(parent: DataFrame, parent_key: str, key: str) -> DataFrame:
    distinct_keys = parent.select(col(parent_key).alias(key)).distinct()
    return distinct_keys.withColumn(f"_known_{key}", lit(True))


def _has_parent(key: str) -> Column:
    return col(f"_known_{key}").isNotNull()


def _count_rows_where(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("_rows"))), lit(0))
