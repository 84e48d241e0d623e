"""Test that embeddings, which dominate database size, are written once per table, not shuffled."""

import shutil
from dataclasses import dataclass, replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.compare import assert_rows
from tests.test_scale import shuffled_columns
from wardset.clinical.build import ComputedVectors, DatabaseBuild
from wardset.clinical.database import Database
from wardset.clinical.settings import Settings
from wardset.imaging.models import FeatureModel, patch_features
from wardset.operators.cohort import CohortRules
from wardset.operators.embeddings import EMBEDDING_COL, EMBEDDING_OK_COL, Embedder
from wardset.plans.database import append_deliveries, refresh_database
from wardset.plans.learning import ventilation_training_set
from wardset.sources.saved import SavedTable

STUDIES_ONLY = Settings(tables=["studies"])
FEW_STUDIES = replace(STUDIES_ONLY, cohort=CohortRules(patients_limit=2))


@dataclass
class VectorIOCounts:
    """Counts of writes containing vectors and of shuffles containing vectors before any write."""

    writes: int
    shuffles: int


@pytest.fixture
def watch(spark, spark_settings, monkeypatch):
    """Provide a function that runs a job with auto-broadcast off and returns ``VectorIOCounts``."""
    df_class = type(spark.range(0))
    original_write = df_class.write.fget

    def run(job, *args) -> VectorIOCounts:
        recorded_writes = []

        def record_write(df: DataFrame):
            recorded_writes.append((df.columns, shuffled_columns(df)))
            return original_write(df)

        no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        with spark_settings(no_broadcast_conf), monkeypatch.context() as patched:
            patched.setattr(df_class, "write", property(record_write))
            job(*args)
        shuffles = [
            columns
            for _, write_shuffles in recorded_writes
            for columns in write_shuffles
        ]
        return VectorIOCounts(
            sum(EMBEDDING_COL in columns for columns, _ in recorded_writes),
            sum(bool({EMBEDDING_COL, "features"} & columns) for columns in shuffles),
        )

    return run


@pytest.fixture(scope="module")
def built(spark, hospital, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("database") / "the ward's 100%")
    DatabaseBuild(spark, hospital, folder).run()
    return folder


def test_label_join_does_not_shuffle_saved_vectors(spark, built, watch, tmp_path):
    io_counts = watch(ventilation_training_set, spark, built, str(tmp_path))
    assert io_counts == VectorIOCounts(writes=1, shuffles=0)
    actual = spark.read.parquet(str(tmp_path / "v00000001")).select(
        "study_id", EMBEDDING_COL, EMBEDDING_OK_COL
    )
    studies = Database.load(spark, built)["studies"].where("study_time IS NOT NULL")
    assert_rows(actual, studies.select(actual.columns).collect(), tolerance=0)


def test_appending_patients_does_not_shuffle_existing_vectors(
    spark, hospital, built, watch, tmp_path
):
    initial_count = (
        DatabaseBuild(spark, hospital, tmp_path, FEW_STUDIES).run()["studies"].count()
    )
    io_counts = watch(append_deliveries, spark, hospital, str(tmp_path), STUDIES_ONLY)
    assert io_counts == VectorIOCounts(writes=2, shuffles=0)
    expected = Database.load(spark, built)["studies"].collect()
    assert initial_count < len(expected)
    assert_rows(Database.load(spark, str(tmp_path))["studies"], expected, tolerance=0)


def test_bucket_count_increases_when_store_exceeds_capacity(
    spark, hospital, built, tmp_path, monkeypatch
):
    DatabaseBuild(spark, hospital, tmp_path, FEW_STUDIES).run()
    saved = SavedTable(spark, str(tmp_path / "studies"))
    expected = Database.load(spark, built)["studies"].collect()
    expected_buckets = 3 * saved.buckets().number
    bucket_bytes = len(expected) * 4096 / (expected_buckets - 0.5)
    monkeypatch.setattr("wardset.clinical.studies.VECTOR_BUCKET_BYTES", bucket_bytes)
    DatabaseBuild(spark, hospital, tmp_path, STUDIES_ONLY).run()
    assert saved.buckets().number == expected_buckets
    assert_rows(saved.read_in_buckets(), expected, tolerance=0)


def test_late_arriving_image_vectors_are_stored_without_shuffle(
    spark, hospital, built, watch, tmp_path
):
    source = shutil.copytree(hospital, tmp_path / "source")
    folder = tmp_path / "db"
    files = pq.read_table(source / "cxr_files.parquet")
    pq.write_table(files[: len(files) // 2], source / "cxr_files.parquet")
    args = spark, str(source), str(folder), STUDIES_ONLY
    DatabaseBuild(*args).run()
    pq.write_table(files, source / "cxr_files.parquet")
    assert watch(refresh_database, *args) == VectorIOCounts(writes=2, shuffles=0)
    expected = Database.load(spark, built)["studies"].collect()
    assert_rows(Database.load(spark, str(folder))["studies"], expected, tolerance=0)
    [store] = (folder / "embeddings").iterdir()
    assert sorted(part.name for part in store.iterdir()) == ["v00000001", "v00000002"]


def test_build_does_not_shuffle_vectors_larger_than_image_files(
    spark, hospital, built, watch, tmp_path
):
    io_counts = watch(DatabaseBuild(spark, hospital, tmp_path, STUDIES_ONLY).run)
    assert io_counts == VectorIOCounts(writes=2, shuffles=0)
    expected = Database.load(spark, built)["studies"].collect()
    assert_rows(Database.load(spark, str(tmp_path))["studies"], expected, tolerance=0)


def test_build_shuffles_vectors_smaller_than_image_files(
    spark, hospital, built, watch, tmp_path
):
    low_dim_model = FeatureModel(
        "short", lambda: lambda batch: patch_features(batch)[:, :2], dimension=2
    )
    build = DatabaseBuild(
        spark,
        hospital,
        tmp_path,
        STUDIES_ONLY,
        ComputedVectors(Embedder(low_dim_model)),
    )
    assert watch(build.run) == VectorIOCounts(writes=2, shuffles=2)
    expected = Database.load(spark, built)["studies"].collect()
    actual = Database.load(spark, str(tmp_path))["studies"].select(
        "study_id", EMBEDDING_COL, EMBEDDING_OK_COL
    )
    assert_rows(
        actual,
        [(r.study_id, r[EMBEDDING_COL][:2], r[EMBEDDING_OK_COL]) for r in expected],
        tolerance=0.01,
    )
