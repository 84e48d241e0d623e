"""Jobs that build, update and load the cohort database."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sort_array

from wardset.clinical.build import (
    CachedVectors,
    ComputedVectors,
    DatabaseBuild,
    StudyVectorProvider,
)
from wardset.clinical.database import (
    Database,
    is_saved_database,
    publish,
    read_manifest,
    get_saved_table,
)
from wardset.clinical.extract import CohortExtract, open_database
from wardset.clinical.settings import DEFAULT_SETTINGS, Settings
from wardset.clinical.snapshot import database_before
from wardset.operators.cohort import CohortRules
from wardset.operators.joins import stack_tables
from wardset.operators.profiling import count_additions, count_changes, profile_table
from wardset.operators.splits import split_cutoffs
from wardset.session import map_concurrently
from wardset.sources.tables import create_literal_df
from wardset.sources.workspace import resolve_output_folder

# A variant without the imaging tables: older patients with shorter stays, and nearly all columns.
# Drop lists are case-sensitive and ignore missing columns, so only deathtime is dropped.
OLDER_PATIENTS = Settings(
    cohort=CohortRules(min_age=65, min_hours=24, max_hours=120),
    tables=(
        "patients",
        "admissions",
        "icustays",
        "chartevents",
        "procedureevents",
        "d_items",
    ),
    drop={"admissions": ("deathtime", "Race", "no_such_column")},
)


def build_database(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    vectors: StudyVectorProvider | None = ComputedVectors(),
) -> DataFrame:
    """Build the annotated tables, embeddings and split cutoffs, and summarize the saved tables."""
    output_dir = resolve_output_folder(spark, output, "database")
    db = DatabaseBuild(spark, source, output_dir, settings, vectors).run()
    cutoff_cols = db.cutoffs.columns() if "studies" in db else []
    return _profile(db).select(
        "table_name",
        "row_count",
        "primary_key",
        "foreign_keys",
        "time_column",
        *cutoff_cols,
    )


def resume_build(
    spark: SparkSession,
    source: str,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    vectors: StudyVectorProvider | None = ComputedVectors(),
) -> DataFrame:
    """Resume an interrupted build in ``output`` and report which tables were reused."""
    build = DatabaseBuild(spark, source, output, settings, vectors)
    profiles = _profile(build.run())
    is_reused = col("table_name").isin([name for name in build if build.reused[name]])
    return profiles.select("table_name", is_reused.alias("reused"), "row_count")


def refresh_database(
    spark: SparkSession,
    source: str,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    vectors: StudyVectorProvider | None = ComputedVectors(),
) -> DataFrame:
    """Refresh the database in ``output`` from its source and count the changed rows.

    Only tables whose raw files changed are rebuilt, and only studies without a valid embedding
    are embedded. An updated row counts as both removed and added.
    """
    previous_versions = read_manifest(spark, output)["tables"]
    return _count_table_changes(
        DatabaseBuild(spark, source, output, settings, vectors).run(),
        output,
        previous_versions,
    )


def append_deliveries(
    spark: SparkSession,
    source: str,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    vectors: StudyVectorProvider | None = ComputedVectors(),
) -> DataFrame:
    """Incrementally load ``source`` into the database in ``output``, creating it if needed.

    If the cohort is unchanged, only new files are read and existing rows are not rewritten. A
    modified or deleted file causes its table to be reprocessed from that file's delivery onward. If
    the cohort changes, all tables are filtered to the new cohort. In every case, the database
    matches a full rebuild. Returns each table's row count and change counts, plus the split cutoffs.
    """
    previous_versions = (
        read_manifest(spark, output)["tables"]
        if is_saved_database(spark, output)
        else {}
    )
    db = DatabaseBuild(spark, source, output, settings, vectors).run()
    changes = _count_table_changes(db, output, previous_versions).withColumnRenamed(
        "rows_after", "row_count"
    )
    cutoff_cols = db.cutoffs.columns() if "studies" in db else []
    return changes.drop("rows_before").select("*", *cutoff_cols)


def compact_database(spark: SparkSession, source: str) -> DataFrame:
    """Compact the small parts written by incremental loads and return each table's part count.

    The data is unchanged, and later deliveries can still be appended.
    """
    db = Database.load(spark, source)
    manifest = read_manifest(spark, source)
    tables = {name: get_saved_table(spark, source, name) for name in db}
    if any(
        tables[name].version != version for name, version in manifest["tables"].items()
    ):
        raise ValueError(
            f"{source} has an unfinished update; run append_deliveries first"
        )
    part_counts = map_concurrently(spark, lambda name: tables[name].compact(), tables)
    cutoffs = db.cutoffs if manifest["cutoffs"] else None
    publish(spark, source, db, cutoffs, orphan_findings=manifest.get("orphan_findings"))
    rows = [{"table_name": name, "parts": count} for name, count in part_counts.items()]
    return create_literal_df(spark, rows, "table_name string, parts int")


def rebuild_with_settings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OLDER_PATIENTS,
) -> DataFrame:
    """Build with the default rules, rebuild in place with ``settings`` and summarize the tables.

    Only tables affected by the settings change are rebuilt.
    """
    output_dir = resolve_output_folder(spark, output, "database")
    DatabaseBuild(
        spark, source, output_dir, replace(DEFAULT_SETTINGS, tables=settings.tables)
    ).run()
    db = DatabaseBuild(spark, source, output_dir, settings).run()
    sorted_columns = sort_array("column_names").alias("column_names")
    return _profile(db).select("table_name", "row_count", sorted_columns, "time_column")


def reload_database(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Save the database with its cached embeddings, then reload and profile it."""
    output_dir = resolve_output_folder(spark, output, "database")
    DatabaseBuild(spark, source, output_dir, settings, CachedVectors()).run()
    return describe_database(spark, output_dir)


def describe_database(spark: SparkSession, source: str) -> DataFrame:
    """Profile the database saved in ``source``, including split cutoffs based on ICU stays."""
    db = Database.load(spark, source)
    stay_cutoffs = split_cutoffs(db["icustays"], "intime")
    return (
        _profile(db)
        .drop("column_names", "null_times")
        .select("*", *stay_cutoffs.columns("stay_"))
    )


def snapshot_database(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    trust_event_times: bool = False,
) -> DataFrame:
    """Save a point-in-time snapshot at the test cutoff to prevent data leakage into training.

    An event must have both occurred and been recorded before the cutoff; see ``database_before``.
    """
    output_dir = resolve_output_folder(spark, output, "snapshot")
    db = open_database(spark, source, settings)
    raw_source = db.source if isinstance(db, CohortExtract) else None
    database_before(db, db.cutoffs.test, raw_source, trust_event_times).save(output_dir)
    return _profile(Database.load(spark, output_dir)).select(
        "table_name", "row_count", "last_time"
    )


def _profile(db: Database) -> DataFrame:
    return stack_tables({name: profile_table(db[name]) for name in db}, "table_name")


def _count_table_changes(
    db: Database, db_dir: str, previous_versions: Mapping[str, str]
) -> DataFrame:
    """Count the changed rows in each table in ``db_dir`` since its previous version, if any."""

    def diff_table(name: str) -> DataFrame:
        if name not in previous_versions:
            return count_additions(db[name].limit(0), db[name])
        unchanged, removed, added = get_saved_table(db.spark, db_dir, name).difference(
            previous_versions[name]
        )
        if removed.isEmpty():
            return count_additions(unchanged, added)
        return count_changes(removed, added, unchanged)

    return stack_tables(map_concurrently(db.spark, diff_table, db), "table_name")
