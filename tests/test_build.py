import math
import shutil
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, assert_rows, connect_duckdb
from wardset.clinical.build import CachedVectors, ComputedVectors, DatabaseBuild
from wardset.clinical.database import Database, read_manifest
from wardset.clinical.schema import DATABASE_TABLES, DEFAULT_DROP_COLUMNS
from wardset.clinical.settings import DEFAULT_SETTINGS, Settings
from wardset.imaging.models import PATCH_MODEL
from wardset.operators.annotations import table_keys
from wardset.operators.cohort import CohortRules
from wardset.operators.embeddings import Embedder
from wardset.operators.profiling import count_changes
from wardset.operators.splits import NoTimesError
from wardset.plans import embeddings_sql, extraction_sql, tasks_sql
from wardset.plans.database import refresh_database, resume_build
from wardset.plans.embeddings import embed_images
from wardset.plans.tasks import ventilation_task
from wardset.sources.image_store import ImageFolder
from wardset.sources.tables import MissingTableError, scan_table


class FailingVectorProvider(CachedVectors):
    def attach(self, studies, source, folder):
        raise ConnectionError("made-up outage")


@pytest.fixture(scope="module")
def built(spark, hospital, tmp_path_factory) -> str:
    db_dir = str(tmp_path_factory.mktemp("database"))
    DatabaseBuild(spark, hospital, db_dir).run()
    return db_dir


def test_saved_tables_match_extraction_and_support_tasks(spark, hospital, built):
    db = Database.load(spark, built)
    assert list(db) == list(DATABASE_TABLES)
    assert_matches_sql(db["chartevents"], extraction_sql.MEASUREMENTS, hospital)
    assert_matches_sql(db["findings"], extraction_sql.FINDINGS, hospital)
    assert_matches_sql(
        ventilation_task(spark, built), tasks_sql.VENTILATION_LABELS, hospital
    )
    with pytest.raises(ValueError, match="already built"):
        ventilation_task(spark, built, settings=Settings(CohortRules(min_age=18)))
    embeddings_df = embed_images(spark, hospital)
    assert_rows(db["studies"].select(embeddings_df.columns), embeddings_df.collect())


def test_manifest_records_orphan_findings_count(spark, hospital, built):
    orphan_count_sql = f"""
        {extraction_sql.WITH_TABLES}
        SELECT count(*) - (SELECT count(*) FROM findings)
        FROM cxr_findings WHERE subject_id IN (SELECT subject_id FROM stays)
    """
    with connect_duckdb(hospital) as connection:
        [(expected,)] = connection.sql(orphan_count_sql).fetchall()
    assert read_manifest(spark, built)["orphan_findings"] == expected > 0


def test_save_and_load_round_trip_is_exact(spark, built, tmp_path):
    original = Database.load(spark, built)
    original.save(str(tmp_path))
    reloaded = Database.load(spark, str(tmp_path))
    assert reloaded.cutoffs == original.cutoffs
    for name, df in original.items():
        assert reloaded[name].dtypes == df.dtypes
        assert table_keys(reloaded[name]) == table_keys(df)
        assert_rows(reloaded[name], df.collect(), tolerance=0)


def test_settings_change_rebuilds_only_affected_tables_and_reuses_embeddings(
    spark, hospital, built, tmp_path
):
    db_dir = shutil.copytree(built, tmp_path / "copy")
    settings = Settings(
        drop={**DEFAULT_DROP_COLUMNS, "studies": ()}, numeric_match="value"
    )
    broken_provider = ComputedVectors(Embedder(replace(PATCH_MODEL, load=lambda: None)))
    build = DatabaseBuild(spark, hospital, db_dir, settings, broken_provider)
    assert "viewposition" in build.run()["studies"].columns
    assert {name for name in build if not build.reused[name]} == {
        "chartevents",
        "studies",
    }


def test_detects_changed_source_files(spark, table, tmp_path):
    source = tmp_path / "source"
    settings = Settings(tables=["d_items"])
    for row_count in (1, 2):
        table("itemid long", (row_count,)).write.mode("append").parquet(
            str(source / "d_items")
        )
        db = DatabaseBuild(spark, source, tmp_path / "db", settings).run()
        assert list(db) == ["d_items"] and db["d_items"].count() == row_count
    output_names = {path.name for path in (tmp_path / "db").iterdir()}
    assert output_names == {"d_items", "manifest", "source_files"}


@pytest.mark.parametrize("kind", ["folder", "catalog table", "view"])
def test_detects_same_size_file_rewrite_in_partition(spark, tmp_path, kind):
    table_dir = tmp_path / "d_items"
    namespace = kind.replace(" ", "_") + "_source"
    file = table_dir / "part=1" / "rows.parquet"
    file.parent.mkdir(parents=True)
    source = tmp_path if kind == "folder" else f"catalog:{namespace}"

    def run_build() -> tuple:
        job = DatabaseBuild(
            spark, source, tmp_path / "db", Settings(tables=["d_items"])
        )
        return (
            job.run()["d_items"].first().itemid,
            job.reused["d_items"],
            file.stat().st_size,
        )

    pq.write_table(pa.table({"itemid": [1]}), file)
    size = file.stat().st_size
    spark.sql(f"CREATE DATABASE {namespace}")
    if kind == "view":
        spark.sql(
            f"CREATE VIEW {namespace}.d_items AS SELECT * FROM parquet.`{table_dir}`"
        )
    else:
        spark.catalog.createTable(f"{namespace}.d_items", str(file.parent))
    assert [run_build(), run_build()] == [(1, False, size), (1, kind != "view", size)]
    pq.write_table(pa.table({"itemid": [2]}), file)
    assert run_build() == (2, False, size)


def test_refresh_picks_up_late_arriving_images(spark, hospital, built, tmp_path):
    files_df = scan_table(spark, hospital, "cxr_files")
    store = ImageFolder(str(tmp_path / "images"))
    db_dir = tmp_path / "db"
    build_args = (hospital, str(db_dir), Settings(tables=["studies"]))
    build_args += (ComputedVectors(image_folder=store.root),)
    store.write(files_df.where("crc32(path) % 2 = 0"))
    embedded_count = (
        DatabaseBuild(spark, *build_args).run()["studies"].where("embedding_ok").count()
    )
    store.write(files_df)

    expected = Database.load(spark, built)["studies"].collect()
    late_count = sum(row.embedding_ok for row in expected) - embedded_count
    assert late_count > 0
    assert_rows(
        refresh_database(spark, *build_args),
        [("studies", *[len(expected)] * 2, late_count, late_count)],
    )
    assert_rows(Database.load(spark, str(db_dir))["studies"], expected, tolerance=0)
    paths_before = sorted(db_dir.rglob("*"))
    assert_rows(
        refresh_database(spark, *build_args), [("studies", *[len(expected)] * 2, 0, 0)]
    )
    assert sorted(db_dir.rglob("*")) == paths_before


def test_count_changes_compares_full_rows_including_duplicates(table):
    schema = "n long, x array<float>"
    unchanged_rows = [(None, None), (1, [math.nan])]
    before_df = table(schema, *unchanged_rows, (2, [1.0]), (3, []), (3, []), (3, []))
    after_df = table(schema, *unchanged_rows, (2, [2.0]), (3, []), (None, None))
    assert_rows(count_changes(before_df, after_df), [(6, 5, 2, 3)])


def test_count_changes_is_sensitive_to_null_position(table):
    schema = "a long, b long, x array<long>"
    before_df = table(schema, (1, None, []), (2, 2, [None, 3]), (4, 4, None))
    after_df = table(schema, (None, 1, []), (2, 2, [3, None]), (4, 4, []))
    assert_rows(count_changes(before_df, after_df), [(3, 3, 3, 3)])


def test_interrupted_build_is_not_published_until_resumed(spark, hospital, tmp_path):
    ignore_images = shutil.ignore_patterns("cxr_files*")
    source = shutil.copytree(hospital, tmp_path / "source", ignore=ignore_images)
    db_dir = str(tmp_path / "db")
    with pytest.raises(ConnectionError):
        DatabaseBuild(spark, source, db_dir, vectors=FailingVectorProvider()).run()
    with pytest.raises(MissingTableError):
        Database.load(spark, db_dir)
    spark.range(3).write.parquet(f"{db_dir}/studies/v00000001")
    paths_before = sorted((tmp_path / "db" / "chartevents").rglob("*"))

    report = resume_build(spark, source, db_dir, vectors=CachedVectors()).collect()
    assert {row.table_name for row in report if not row.reused} == {"studies"}
    assert sorted((tmp_path / "db" / "chartevents").rglob("*")) == paths_before
    columns = [
        "study_id",
        "subject_id",
        "study_time",
        "image_embedding",
        "embedding_ok",
    ]
    studies_df = Database.load(spark, db_dir)["studies"].select(columns)
    assert_matches_sql(studies_df, embeddings_sql.STUDIES_WITH_VECTORS, hospital)


def test_cohort_without_study_timestamps_raises(spark, hospital, tmp_path):
    empty_cohort_settings = replace(
        DEFAULT_SETTINGS, cohort=CohortRules(min_age=200), tables=["studies"]
    )
    with pytest.raises(NoTimesError, match="study_time"):
        DatabaseBuild(spark, hospital, tmp_path, empty_cohort_settings).run()


def test_settings_reject_unknown_tables_and_dropped_keys():
    with pytest.raises(ValueError, match="labevents"):
        Settings(tables=["labevents"])
    with pytest.raises(ValueError, match="stay_id"):
        Settings(drop={"icustays": ["stay_id"]})
