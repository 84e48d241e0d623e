"""Jobs that validate and enforce referential integrity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardset.clinical.extract import open_database
from wardset.clinical.schema import SOURCE_FOREIGN_KEYS
from wardset.clinical.settings import DEFAULT_SETTINGS, Settings
from wardset.operators import integrity
from wardset.operators.integrity import ForeignKey
from wardset.operators.joins import union_all
from wardset.session import map_concurrently
from wardset.sources.saved import save_table
from wardset.sources.tables import Source, create_literal_df
from wardset.sources.workspace import resolve_output_folder

# The cascade also requires each image to belong to a patient with an ICU stay.
CASCADE_KEYS = (
    *SOURCE_FOREIGN_KEYS,
    ForeignKey("cxr_metadata", "subject_id", "icustays"),
)


def integrity_report(
    spark: SparkSession,
    source: str,
    foreign_keys: Sequence[ForeignKey] = SOURCE_FOREIGN_KEYS,
) -> DataFrame:
    """Count matched and orphaned rows for each foreign key in the raw tables."""
    tables = Source(spark, source)

    def build_report(fk: ForeignKey) -> DataFrame:
        child = tables[fk.child]
        parent = tables[fk.parent]
        return integrity.integrity_report(child, parent, fk.key, fk.target).select(
            lit(fk.child).alias("child_table"),
            lit(fk.key).alias("key_name"),
            lit(fk.parent).alias("parent_table"),
            "*",
        )

    return union_all(map(build_report, foreign_keys))


def cascade_drop_orphans(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    foreign_keys: Sequence[ForeignKey] = CASCADE_KEYS,
) -> DataFrame:
    """Recursively drop orphaned rows, save the tables and return row counts before and after."""
    folder = resolve_output_folder(spark, output, "consistent")
    tables = Source(spark, source)
    raw_tables = {
        name: tables[name] for fk in foreign_keys for name in (fk.parent, fk.child)
    }
    cleaned_tables = integrity.cascade_drop_orphans(
        raw_tables,
        foreign_keys,
        save=lambda name, df: save_table(df, f"{folder}/{name}", name),
    )

    def count_rows(name: str) -> dict:
        rows_before = raw_tables[name].count()
        rows_after = cleaned_tables[name].count()
        return {
            "table_name": name,
            "rows_before": rows_before,
            "rows_after": rows_after,
        }

    counts = list(map_concurrently(spark, count_rows, raw_tables).values())
    return create_literal_df(
        spark, counts, "table_name string, rows_before long, rows_after long"
    )


def validate_database(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count duplicate primary keys, dangling foreign keys and null timestamps in the database."""
    return integrity.validate_tables(open_database(spark, source, settings))
