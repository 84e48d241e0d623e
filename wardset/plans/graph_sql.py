"""DuckDB reference queries used to test the graph jobs."""

from collections.abc import Iterable
from itertools import permutations

from wardset.plans.database_sql import BUILT_TABLES, OWNING_TABLES, BuiltTable
from wardset.plans.extraction_sql import KNOWN_EVENTS, WITH_TABLES
from wardset.plans.splits_sql import STUDY_SPLIT, WITH_CUTOFFS


def _node_index_sql(table: str, key: str) -> str:
    return f"""(
        SELECT key_value, row_number() OVER (ORDER BY key_value) - 1 AS node_index
        FROM (SELECT DISTINCT {key} AS key_value FROM {table})
    )"""


NODE_INDICES = f"""
    SELECT 'itemid' AS key_name, * FROM {_node_index_sql("d_items", "itemid")}
    UNION ALL SELECT 'study_id', * FROM {_node_index_sql("cxr_metadata", "study_id")}
    UNION ALL SELECT 'orderid', * FROM {_node_index_sql("procedureevents", "orderid")}
"""

INDEXED_MEASUREMENTS = f"""
    SELECT stay.node_index AS stay_index, item.node_index AS item_index, charttime, value
    FROM chartevents
    JOIN {_node_index_sql("icustays", "stay_id")} stay ON stay.key_value = stay_id
    JOIN {_node_index_sql("d_items", "itemid")} item ON item.key_value = itemid
"""

EDGES = WITH_TABLES + " UNION ALL ".join(f"""
    SELECT DISTINCT '{table.name}' AS src_table, src.node_index AS src_index,
           '{OWNING_TABLES[key].name}' AS dst_table, dst.node_index AS dst_index,
           {table.time or "NULL"}::TIMESTAMP AS edge_time
    FROM {table.rows}
    JOIN {_node_index_sql(table.rows, table.primary_key)} src ON src.key_value = {table.primary_key}
    JOIN {_node_index_sql(OWNING_TABLES[key].rows, key)} dst ON dst.key_value = {key}
    """ for table in OWNING_TABLES.values() for key in table.foreign_keys)


def _nodes_cte(table: BuiltTable) -> str:
    relation = table.rows
    time_expr = table.time or "TIMESTAMP '-infinity'"
    if table.name == "findings":
        relation = (
            "findings JOIN (SELECT study_id, study_time FROM studies) USING (study_id)"
        )
        time_expr = "study_time"
    keys = ", ".join(filter(None, [table.primary_key, *table.foreign_keys]))
    order_by, distinct = (
        (keys, "DISTINCT") if table.primary_key else (f"moment, {keys}", "")
    )
    return f"""{table.name}_nodes AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY {order_by}) - 1 AS node
        FROM (SELECT {distinct} {keys}, {time_expr} AS moment FROM {relation})
    )"""


def _sample_neighbours_sql(frontier_sql: str) -> str:
    """Rank all neighbours as of the study time and keep the latest 128 per node and table."""
    return f"""
        FROM ({frontier_sql}) JOIN edges USING (src_table, src_index)
        WHERE dst_time <= study_time
        QUALIFY 128 >= row_number() OVER (
            PARTITION BY study_id, src_table, src_index, dst_table
            ORDER BY dst_time DESC, dst_index DESC)
    """


_BIDIRECTIONAL_EDGES = " UNION ALL ".join(
    f"""
    SELECT '{src}', a.node, '{dst}', b.node, b.moment
    FROM {src}_nodes a JOIN {dst}_nodes b USING ({key})
    """
    for table in BUILT_TABLES
    for key in table.foreign_keys
    for src, dst in permutations([table.name, OWNING_TABLES[key].name])
)

_SEED_PATIENTS = """
    SELECT study_id, study_time, 'patients' AS src_table, node AS src_index
    FROM timed JOIN patients_nodes USING (subject_id)
"""
_HOP_1_FRONTIER = "SELECT study_id, study_time, dst_table AS src_table, dst_index AS src_index FROM hop_1"


def _with_recorded_time(table: BuiltTable) -> BuiltTable:
    is_event = table.rows in ("measurements", "procedures")
    return (
        table._replace(rows=f"known_{table.rows}", time="known_time")
        if is_event
        else table
    )


def _subgraphs_sql(tables: Iterable[BuiltTable]) -> str:
    return f"""
    {WITH_CUTOFFS}, {KNOWN_EVENTS}, {", ".join(map(_nodes_cte, tables))},
    edges(src_table, src_index, dst_table, dst_index, dst_time) AS ({_BIDIRECTIONAL_EDGES}),
    hop_1 AS ({_sample_neighbours_sql(_SEED_PATIENTS)}),
    hop_2 AS ({_sample_neighbours_sql(_HOP_1_FRONTIER)})
    SELECT study_id, hop, src_table, dst_table, {STUDY_SPLIT},
           list(src_index ORDER BY src_index, dst_index) AS src_indices,
           list(dst_index ORDER BY src_index, dst_index) AS dst_indices
    FROM (SELECT 1 AS hop, * FROM hop_1 UNION ALL SELECT 2, * FROM hop_2), cutoffs
    GROUP BY ALL
    """


STUDY_SUBGRAPHS = _subgraphs_sql(BUILT_TABLES)
RECORDED_SUBGRAPHS = _subgraphs_sql(map(_with_recorded_time, BUILT_TABLES))
