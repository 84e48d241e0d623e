"""Build a graph from annotated tables: rows with a primary key are nodes, foreign keys are edges."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from wardset.functions.times import timestamp_literal
from wardset.operators.annotations import table_keys
from wardset.operators.joins import lookup_join, stack_tables
from wardset.operators.ranking import dense_index


def graph_nodes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name``, ``key_value`` and ``node_index`` per distinct integer primary key."""
    primary_keys = {
        name: table.select(col(key).cast("long").alias("key_value"))
        for name, table in tables.items()
        if (key := table_keys(table).primary_key)
    }
    return dense_index(
        stack_tables(primary_keys, "table_name"), "key_value", by=["table_name"]
    )


def graph_edges(tables: Mapping[str, DataFrame], nodes: DataFrame) -> DataFrame:
    """Return one timestamped edge per node and foreign key that references one of ``nodes``."""
    references_by_table = {
        name: _foreign_key_references(table)
        for name, table in tables.items()
        if table_keys(table).primary_key and table_keys(table).foreign_keys
    }
    nodes = nodes.select("table_name", "key_value", "node_index")
    sources = stack_tables(references_by_table, "src_table").join(
        nodes.toDF("src_table", "src_key", "src_index"), ["src_table", "src_key"]
    )
    references = sources.select(
        "src_table",
        "src_index",
        "edge_time",
        inline("links").alias("dst_table", "dst_key"),
    )
    targets = nodes.toDF("dst_table", "dst_key", "dst_index")
    edges = lookup_join(references, targets, ["dst_table", "dst_key"], "inner")
    return edges.select("src_table", "src_index", "dst_table", "dst_index", "edge_time")


def _foreign_key_references(table: DataFrame) -> DataFrame:
    """Return each distinct row's primary key, event time and referenced (table, key) pairs."""
    keys = table_keys(table)
    edge_time = col(keys.time_column) if keys.time_column else timestamp_literal(None)
    src_key = col(keys.primary_key).cast("long")
    rows = table.select(
        src_key.alias("src_key"), edge_time.alias("edge_time"), *keys.foreign_keys
    )
    targets = (
        struct(lit(parent).alias("table"), col(key).cast("long").alias("key"))
        for key, parent in keys.foreign_keys.items()
    )
    return rows.distinct().select(
        "src_key", "edge_time", array(*targets).alias("links")
    )
