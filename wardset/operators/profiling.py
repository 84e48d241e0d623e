"""Single-row table profiles and change summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, isnull, lit, transform, xxhash64
from pyspark.sql.types import ArrayType, AtomicType, StructField

from wardset.functions.columns import named, quoted
from wardset.operators.annotations import detect_time_column, table_keys


def profile_table(df: DataFrame) -> DataFrame:
    """Summarize a table's columns, row count, declared keys and time range.

    Select only the fields you need: the time column is pruned unless one of its statistics is used.
    """
    keys = table_keys(df)
    time_column = keys.time_column or detect_time_column(df)
    time_sql = quoted(time_column) if time_column else "CAST(NULL AS TIMESTAMP_NTZ)"
    stats = {
        "column_names": _string_array_literal(df.columns),
        "row_count": count("*"),
        "primary_key": lit(keys.primary_key).cast("string"),
        "foreign_keys": _string_array_literal(sorted(keys.foreign_keys)),
        "time_column": lit(time_column).cast("string"),
        "first_time": expr(f"min({time_sql})"),
        "last_time": expr(f"max({time_sql})"),
        "null_times": expr(
            f"count_if({time_sql} IS NULL)" if time_column else "bigint(NULL)"
        ),
    }
    return df.agg(*stats.values()).toDF(*stats)


def _string_array_literal(values: list[str]) -> Column:
    return lit(values).cast("array<string>")


def count_changes(
    before: DataFrame, after: DataFrame, unchanged: DataFrame | None = None
) -> DataFrame:
    """Return one row with ``rows_before``, ``rows_after``, ``rows_added`` and ``rows_removed``.

    Rows are compared on all columns, and duplicates are counted. Null equals null, NaN equals NaN,
    and a column missing from one side is treated as null. Only a 128-bit hash of each row is
    shuffled. ``unchanged`` holds additional rows known to be on both sides; they are only counted.
    """
    old = before.withColumn("_old", lit(1))
    new = after.withColumn("_new", lit(1))
    combined = old.unionByName(new, allowMissingColumns=True)
    hash_cols = [
        col
        for field in combined.drop("_old", "_new").schema
        for col in _hash_inputs(field)
    ]
    grouped = combined.groupBy(*(xxhash64(lit(seed), *hash_cols) for seed in range(2)))
    counts = grouped.agg(count("_old").alias("_old"), count("_new").alias("_new"))
    if unchanged is not None:
        counts = counts.select("_old", "_new").union(unchanged.selectExpr("1", "1"))
    return _aggregate_change_counts(counts)


def count_additions(before: DataFrame, added: DataFrame) -> DataFrame:
    """Return the ``count_changes`` summary for an append-only change, without reading columns."""
    return _aggregate_change_counts(
        before.selectExpr("1 AS _old", "1 AS _new").union(added.selectExpr("0", "1"))
    )


def _hash_inputs(field: StructField) -> list[Column]:
    """Return a field's value plus markers for nulls and array bounds, which Spark hashes ignore."""
    value = named(field.name)
    data_type = field.dataType
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, AtomicType
    ):
        return [value, isnull(value), transform(value, lambda item: item.isNull())]
    return [
        value if isinstance(data_type, AtomicType) else value.cast("string"),
        isnull(value),
    ]


def _aggregate_change_counts(counts: DataFrame) -> DataFrame:
    metrics = {
        "rows_before": "_old",
        "rows_after": "_new",
        "rows_added": "greatest(_new - _old, 0)",
        "rows_removed": "greatest(_old - _new, 0)",
    }
    return counts.selectExpr(
        *(f"coalesce(sum({x}), 0) AS {name}" for name, x in metrics.items())
    )
