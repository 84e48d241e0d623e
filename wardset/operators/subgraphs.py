"""Point-in-time neighbour sampling around entities for graph models.

Each row of the annotated tables is a node, and foreign keys define bidirectional edges. Fan-out
can be very high, for example from a code to its measurements, so a node's children are never
collected in full or joined to the sampling requests. Instead, children and requests are sorted
together by time and split into pages, and each request takes the children immediately preceding it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    inline,
    lit,
    nullif,
    sort_array,
    struct,
    when,
)

from wardset.functions.columns import named
from wardset.functions.times import timestamp_literal
from wardset.operators.annotations import TableKeys, annotate_table, table_keys
from wardset.operators.joins import lookup_join, stack_tables, union_all
from wardset.operators.preceding import preceding_values
from wardset.operators.ranking import number_rows
from wardset.sources.workspace import SaveFn, checkpoint_if_large, checkpoint_table

_REQUEST_KEYS = ["seed", "moment"]
_ADJACENCY_KEYS = ["src_table", "src_index", "dst_table"]
_SAMPLE_KEYS = ["seed", "hop", "src_table", "dst_table"]


def inherit_parent_time(
    tables: Mapping[str, DataFrame], name: str, key: str
) -> DataFrame:
    """Add to table ``name`` the time column of the parent referenced by foreign key ``key``."""
    keys = table_keys(tables[name])
    parent = tables[keys.foreign_keys[key]]
    parent_keys = table_keys(parent)
    times = parent.groupBy(col(parent_keys.primary_key).alias(key)).agg(
        F.min(parent_keys.time_column)
    )
    joined = lookup_join(tables[name], times.toDF(key, parent_keys.time_column), [key])
    return annotate_table(joined, replace(keys, time_column=parent_keys.time_column))


def index_nodes(table: DataFrame) -> DataFrame:
    """Convert an annotated table to nodes by adding a zero-based ``node_index``.

    A table with a primary key is deduplicated on it, keeping the minimum row per key, and indexed
    in ascending key order. Otherwise every row is a node, including duplicates, ordered by time,
    foreign keys in alphabetical order and the remaining columns, with nulls last.
    """
    keys = table_keys(table)
    if keys.primary_key:
        grouped = table.dropna(subset=keys.primary_key).groupBy(keys.primary_key)
        table = grouped.agg(
            F.min(struct(*map(named, table.columns))).alias("row")
        ).select("row.*")
        order = [keys.primary_key]
    else:
        order = dict.fromkeys(
            [keys.time_column, *sorted(keys.foreign_keys), *table.columns]
        )
    nodes = number_rows(table, [named(name).asc_nulls_last() for name in order if name])
    return annotate_table(nodes, keys)


@dataclass(frozen=True)
class TemporalGraph:
    """Checkpointed ``links`` and referenced ``parents`` for each table with foreign keys.

    A links table has one row per node: its ``node`` index and ``time``, plus ``parent_N`` and
    ``time_N`` for the referenced node in the N-th parent table. Nodes from tables without a time
    column get the minimum timestamp, so they are always visible. Nodes with a null timestamp are
    never visible and have no links.
    """

    links: Mapping[str, DataFrame]
    parents: Mapping[str, Sequence[str]]

    @staticmethod
    def of(nodes: Mapping[str, DataFrame]) -> TemporalGraph:
        """Build a graph from saved ``index_nodes`` output. Dangling foreign keys add no edges."""
        get_targets = cache(
            lambda name: checkpoint_if_large(_select_target_nodes(nodes[name]))
        )
        links, parents = {}, {}
        for name, table in nodes.items():
            foreign_keys = {
                k: p for k, p in table_keys(table).foreign_keys.items() if p in nodes
            }
            if not foreign_keys:
                continue
            rows, parents[name] = _select_foreign_keys(table, foreign_keys), list(
                foreign_keys.values()
            )
            for n, parent in enumerate(parents[name]):
                parent_nodes = get_targets(parent).toDF(
                    f"key_{n}", f"parent_{n}", f"time_{n}"
                )
                rows = lookup_join(rows, parent_nodes, [f"key_{n}"]).drop(f"key_{n}")
            links[name] = checkpoint_table(rows)
        return TemporalGraph(links, parents)

    @property
    def relations(self) -> frozenset[tuple[str, str]]:
        """All (child table, parent table) pairs."""
        return frozenset(
            (child, p) for child, parents in self.parents.items() for p in parents
        )

    def sample(
        self, seeds: DataFrame, table: str, hops: int, neighbours: int
    ) -> DataFrame:
        """Sample neighbours of ``seeds``, whose columns are id, timestamp and a node of ``table``.

        Hop 1 selects the seed node's latest ``neighbours`` from each table, as of the seed
        timestamp (inclusive), breaking ties by the larger index. Each later hop repeats this from
        the nodes just sampled and may revisit nodes. Returns one row per ``seed``, ``hop``,
        ``src_table`` and ``dst_table`` with sampled edges, listed in ascending order in the
        parallel arrays ``src_indices`` and ``dst_indices``.
        """
        if min(hops, neighbours) < 1:
            raise ValueError("hops and neighbours must be at least 1")
        frontier = (
            seeds.toDF(*_REQUEST_KEYS, "src_index")
            .dropna()
            .withColumn("src_table", lit(table))
        )
        reached, edges_by_hop = {table}, {}
        for hop in range(1, hops + 1):
            save = checkpoint_table if hop < hops else lambda df: df
            children = self._latest_children(frontier, reached, neighbours, save)
            edge_lists = [_collect_children(children)]
            sampled = [children.select(*_REQUEST_KEYS, explode("picked"), "dst_table")]
            for name in sorted(reached & self.links.keys()):
                parent_nodes = save(self._visible_parents(frontier, name))
                edge_lists.append(
                    _collect_parents(parent_nodes, name, self.parents[name])
                )
                sampled.append(
                    parent_nodes.select(
                        *_REQUEST_KEYS, _explode_parents(self.parents[name])
                    ).dropna()
                )
            edges_by_hop[hop] = union_all(edge_lists)
            frontier = union_all(
                df.toDF(*_REQUEST_KEYS, "src_index", "src_table") for df in sampled
            )
            # Duplicates only arise from hop 2, when several nodes can sample the same neighbour.
            frontier = frontier.distinct() if hop > 1 else frontier
            reached = {
                b
                for pair in self.relations
                for a, b in (pair, pair[::-1])
                if a in reached
            }
        edges = stack_tables(edges_by_hop, "hop")
        if any(pair[::-1] in self.relations for pair in self.relations):
            # With mutual or self-references, one table can supply both children and parents.
            pairs = sort_array(flatten(collect_list("pairs")))
            edges = edges.groupBy(*_SAMPLE_KEYS).agg(pairs.alias("pairs"))
        return edges.selectExpr(
            *_SAMPLE_KEYS, "pairs.src AS src_indices", "pairs.dst AS dst_indices"
        )

    def _visible_parents(self, frontier: DataFrame, table: str) -> DataFrame:
        """Join each ``parent_N`` to the requests for ``table``, or null if not yet visible."""
        requests = frontier.where(col("src_table") == table).drop("src_table")
        links = self.links[table].withColumnRenamed("node", "src_index")
        positions = range(len(self.parents[table]))
        visible = (
            f"if(time_{n} <= moment, parent_{n}, NULL) AS parent_{n}" for n in positions
        )
        joined = lookup_join(requests, links, ["src_index"], "inner")
        return joined.selectExpr(*_REQUEST_KEYS, "src_index", *visible)

    def _latest_children(
        self, frontier: DataFrame, tables: set[str], most: int, save: SaveFn
    ) -> DataFrame:
        """Find up to ``most`` latest children per request by sorting both together by time."""
        child_tables = (
            when(col("src_table") == parent, child)
            for child, parent in sorted(self.relations)
        )
        has_children = col("src_table").isin(
            sorted(tables & {p for _, p in self.relations})
        )
        requests = frontier.where(has_children)
        requests = requests.withColumn(
            "dst_table", explode(array(*child_tables))
        ).dropna()
        edges = self._edges_to_children().where(has_children)
        combined = union_all(
            [
                edges.selectExpr(
                    *_ADJACENCY_KEYS,
                    "time AS moment",
                    "node AS dst_index",
                    "NULL AS seed",
                ),
                requests.selectExpr(
                    *_ADJACENCY_KEYS, *_REQUEST_KEYS, "NULL AS dst_index"
                ),
            ]
        )
        order = [col("moment"), asc_nulls_last("dst_index"), col("seed")]
        return preceding_values(
            combined, _ADJACENCY_KEYS, order, "dst_index", most, save
        )

    def _edges_to_children(self) -> DataFrame:
        edges = {
            name: links.select(
                "node", "time", _explode_parents(self.parents[name])
            ).dropna()
            for name, links in self.links.items()
        }
        return stack_tables(edges, "dst_table")


def _explode_parents(parents: Sequence[str]) -> Column:
    """Unpivot the ``parent_N`` columns into rows of ``src_index`` and ``src_table``."""
    nodes = (
        struct(col(f"parent_{n}").alias("src_index"), lit(parent).alias("src_table"))
        for n, parent in enumerate(parents)
    )
    return inline(array(*nodes))


def _collect_children(df: DataFrame) -> DataFrame:
    """Collect sorted edge ``pairs`` per seed, source table and child table."""
    df = df.withColumn("picked", sort_array("picked"))
    grouped = _collect_sorted_rows(
        df, ["seed", "src_table", "dst_table"], ["src_index", "picked"]
    )
    pairs = "flatten(transform(rows, r -> transform(r.picked, dst -> (r.src_index AS src, dst))))"
    return grouped.selectExpr("* EXCEPT (rows)", f"{pairs} AS pairs")


def _collect_parents(df: DataFrame, table: str, parents: Sequence[str]) -> DataFrame:
    """Like ``_collect_children``, but shuffle a node's parents as one row before exploding them."""
    columns = {f"parent_{n}": parent for n, parent in enumerate(parents)}

    def build_edge_list(parent: str) -> Column:
        by_key = [
            expr(
                f"transform(filter(rows, r -> r.{c} IS NOT NULL), r -> (r.src_index, r.{c}))"
            )
            for c in columns
            if columns[c] == parent
        ]
        first, *rest = (
            pairs.cast("array<struct<src: long, dst: long>>") for pairs in by_key
        )
        pairs = sort_array(concat(first, *rest)) if rest else first
        return struct(lit(parent).alias("dst_table"), pairs.alias("pairs"))

    edge_lists = inline(array(*map(build_edge_list, dict.fromkeys(parents))))
    nodes = _collect_sorted_rows(df, ["seed"], ["src_index", *columns])
    return nodes.select("seed", lit(table).alias("src_table"), edge_lists).where(
        "size(pairs) > 0"
    )


def _collect_sorted_rows(df: DataFrame, by: list[str], columns: list[str]) -> DataFrame:
    """Collect sorted ``rows`` per group. Repartition first: map-side aggregation only adds a sort."""
    rows = sort_array(collect_list(struct(*columns)))
    return (
        df.select(*by, *columns).repartition(*by).groupBy(*by).agg(rows.alias("rows"))
    )


def _select_foreign_keys(
    nodes: DataFrame, foreign_keys: Mapping[str, str]
) -> DataFrame:
    """Select timestamped nodes and their ``key_N``, nulling duplicate references to a parent."""
    keys, seen_keys = [], defaultdict(list)
    for n, (name, parent) in enumerate(foreign_keys.items()):
        key = col(name).cast("long")
        keys.append(reduce(nullif, seen_keys[parent], key).alias(f"key_{n}"))
        seen_keys[parent].append(key)
    index = col("node_index").alias("node")
    time = _node_time(table_keys(nodes)).alias("time")
    return nodes.select(index, time, *keys).dropna(subset=["node", "time"])


def _select_target_nodes(nodes: DataFrame) -> DataFrame:
    keys = table_keys(nodes)
    targets = nodes.select(
        col(keys.primary_key).cast("long"), "node_index", _node_time(keys)
    )
    return targets.toDF("key", "node", "time").dropna()


def _node_time(keys: TableKeys) -> Column:
    return (
        col(keys.time_column)
        if keys.time_column
        else timestamp_literal(datetime(1, 1, 1))
    )
