"""Ad-hoc SQL over the raw tables."""

from collections.abc import Collection, Mapping
from datetime import datetime
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit

from wardset.functions.times import timestamp_literal
from wardset.sources.tables import Source


def run_sql(source: Source, query: str, parameters: Mapping[str, object]) -> DataFrame:
    """Run a query that references ``source`` tables as ``{table}`` and parameters as ``:name``.

    Spark binds each parameter as a value, never as query text. A list becomes an array, for
    ``array_contains(:name, column)``, and a naive ``datetime`` becomes a ``timestamp_ntz``.
    """
    table_names = {name for _, name, _, _ in Formatter().parse(query) if name}
    literals = {name: _to_literal_column(value) for name, value in parameters.items()}
    return source.spark.sql(
        query, literals, **{name: source[name] for name in table_names}
    )


def _to_literal_column(value: object) -> Column:
    if isinstance(value, datetime) and value.tzinfo is None:
        return timestamp_literal(value)
    if isinstance(value, Collection) and not isinstance(value, (str, bytes)):
        return array(*map(_to_literal_column, value))
    return lit(value)
