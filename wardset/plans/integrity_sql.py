"""DuckDB reference queries used to test the integrity jobs."""

from wardset.clinical.schema import SOURCE_FOREIGN_KEYS
from wardset.plans.database_sql import BUILT_TABLES, OWNING_TABLES, BuiltTable
from wardset.plans.extraction_sql import WITH_TABLES

ORPHAN_COUNTS = " UNION ALL ".join(f"""
    SELECT '{fk.child}' AS child_table, '{fk.key}' AS key_name, '{fk.parent}' AS parent_table,
           count(*) AS rows_before, count(*) FILTER (known) AS rows_after,
           count(*) FILTER (known IS NOT TRUE) AS rows_dropped,
           count(*) FILTER (id IS NULL) AS null_keys,
           count(DISTINCT id) FILTER (known IS NOT TRUE) AS missing_parents
    FROM (SELECT {fk.key} AS id, {fk.key} IN (SELECT {fk.key} FROM {fk.parent}) AS known
          FROM {fk.child})
    """ for fk in SOURCE_FOREIGN_KEYS)

_HAS_EVENT_PARENTS = """
    hadm_id IN (SELECT hadm_id FROM admissions) AND itemid IN (SELECT itemid FROM d_items)
    AND stay_id IN (SELECT stay_id FROM kept_icustays)
"""
_CASCADE_FILTERS = {
    "admissions": "true",
    "d_items": "true",
    "icustays": "hadm_id IN (SELECT hadm_id FROM admissions)",
    "procedureevents": _HAS_EVENT_PARENTS,
    "chartevents": _HAS_EVENT_PARENTS,
    "cxr_metadata": "subject_id IN (SELECT subject_id FROM kept_icustays)",
    "cxr_findings": "study_id IN (SELECT study_id FROM kept_cxr_metadata)",
}
CASCADE_COUNTS = (
    "WITH "
    + ", ".join(
        f"kept_{name} AS (FROM {name} WHERE {predicate})"
        for name, predicate in _CASCADE_FILTERS.items()
    )
    + " UNION ALL ".join(f"""
        SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_before,
               (SELECT count(*) FROM kept_{name}) AS rows_after
        """ for name in _CASCADE_FILTERS)
)


def _violations_sql(table: BuiltTable) -> str:
    orphan_filters = [
        f"{k} NOT IN (SELECT {k} FROM {OWNING_TABLES[k].rows})"
        for k in table.foreign_keys
    ]
    distinct_key = f"DISTINCT {table.primary_key}" if table.primary_key else "*"
    return f"""
        SELECT '{table.name}' AS table_name, count(*) AS row_count,
               count(*) - count({distinct_key}) AS duplicate_key_rows,
               count(*) FILTER ({" OR ".join(orphan_filters) or "false"}) AS dangling_rows,
               count(*) - count({table.time or "*"}) AS untimed_rows
        FROM {table.rows}
    """


DATABASE_VIOLATIONS = WITH_TABLES + " UNION ALL ".join(
    map(_violations_sql, BUILT_TABLES)
)
