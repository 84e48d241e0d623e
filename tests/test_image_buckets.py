from datetime import datetime
from uuid import uuid4

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_matches_sql, assert_rows
from tests.pictures import png_bytes
from tests.test_scale import get_executed_plan, shuffled_columns
from wardset.cli import main
from wardset.plans.embeddings import embed_bucketed_images, embed_images
from wardset.plans.images import catalog_images, compact_images
from wardset.plans.images_sql import STORED_FILES
from wardset.sources import image_buckets
from wardset.sources.image_buckets import BucketedImageStore
from wardset.sources.saved import VersionLog
from wardset.sources.tables import MissingTableError

FILE_SCHEMA = "path string, content binary, modified_at timestamp_ntz"
EARLY = datetime(2150, 1, 1)
LATE = datetime(2150, 1, 2)

INITIAL_FILES = [(f"f{n}", b"first", EARLY) for n in range(100)] + [
    ("untimed", b"", None)
]
UPDATED_FILES = [
    ("f0", b"corrected", LATE),
    *INITIAL_FILES[1:],
    ("new", b"added", LATE),
]


def count_stages(spark, action) -> int:
    """Count the Spark stages that ``action`` runs. A single stage implies no shuffle."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    return sum(
        len(tracker.getJobInfo(job).stageIds)
        for job in tracker.getJobIdsForGroup(job_group)
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("store") / "patients' images"


@pytest.fixture(scope="module")
def store(spark, table, folder) -> BucketedImageStore:
    store = BucketedImageStore(spark, str(folder))
    store.update(table(FILE_SCHEMA, *INITIAL_FILES), buckets=3)
    # Simulate uncommitted files left by an interrupted update.
    table(FILE_SCHEMA, ("f1", b"unfinished", LATE)).write.parquet(
        str(folder / "v00000002")
    )
    store.update(table(FILE_SCHEMA, *UPDATED_FILES))
    return store


def test_update_writes_only_new_and_changed_files(spark, table, store, folder):
    store.update(table(FILE_SCHEMA, *UPDATED_FILES))
    assert_rows(
        BucketedImageStore(spark.newSession(), store.folder).files(), UPDATED_FILES
    )
    assert max(folder.iterdir()).name == "v00000003"
    assert spark.read.parquet(str(folder / "v00000003")).count() == 2
    assert spark.catalog.listTables(pattern="wardset_*") == []


def test_process_passes_only_requested_files_without_shuffle_or_sort(
    table, store, large_scale
):
    paths = ["f0", "f1", "f1", "F2", "new", "absent", None]
    requested = table("path string", *((path,) for path in paths)).repartition(
        50, "path"
    )
    actual = store.process(requested, lambda files: files)
    assert not any("content" in columns for columns in shuffled_columns(actual))
    content_by_path = {path: content for path, content, _ in UPDATED_FILES}
    assert_rows(actual, [(path, content_by_path.get(path)) for path in paths])
    assert "Sort" not in get_executed_plan(
        actual
    ) and "Broadcast" not in get_executed_plan(actual)


def test_bucketed_embeddings_match_source_table_with_deleted_files(
    spark, hospital, tmp_path
):
    png = png_bytes(np.full((8, 8, 1), 200, np.uint8))
    paths = catalog_images(spark, hospital).select("path")
    stale_files = paths.withColumns({"content": lit(png), "modified_at": lit(None)})
    BucketedImageStore(spark, str(tmp_path / "images")).update(stale_files)
    expected = embed_images(spark, hospital).collect()
    assert_rows(
        embed_bucketed_images(spark, hospital, str(tmp_path)), expected, tolerance=0
    )


def test_withdrawn_file_is_hidden_until_reingested(spark, table, tmp_path):
    store = BucketedImageStore(spark, str(tmp_path))
    store.update(table(FILE_SCHEMA, *INITIAL_FILES), buckets=2)
    paths = table("path string", ("f0",), ("f0",), ("untimed",), ("absent",), (None,))
    store.withdraw(paths)
    store.withdraw(paths)
    assert max(tmp_path.iterdir()).name == "v00000002"
    assert_rows(store.files(), INITIAL_FILES[1:-1])
    assert store.fetch(paths).where("content IS NOT NULL").isEmpty()
    store.update(table(FILE_SCHEMA, *INITIAL_FILES))
    assert_rows(store.files(), INITIAL_FILES)


@pytest.mark.parametrize(
    ("buckets", "shuffles"), [(None, False), (12, False), (5, True)]
)
def test_compaction_keeps_only_current_files(spark, table, tmp_path, buckets, shuffles):
    store = BucketedImageStore(spark, str(tmp_path))
    current = [UPDATED_FILES[0], *UPDATED_FILES[2:]]
    store.update(table(FILE_SCHEMA, *INITIAL_FILES), buckets=3)
    store.mirror(table(FILE_SCHEMA, *current))
    assert (count_stages(spark, lambda: store.compact(buckets)) > 1) == shuffles
    store.compact(buckets)
    *old_versions, latest_version = sorted(tmp_path.iterdir())
    assert (
        sorted(store.superseded()) == list(map(str, old_versions))
        and len(old_versions) == 3
    )
    assert spark.read.parquet(str(latest_version)).count() == len(current)
    assert len(list(latest_version.glob("*.parquet"))) == (buckets or 3)
    actual = store.fetch(table(FILE_SCHEMA, *UPDATED_FILES).select("path"))
    assert_rows(
        actual, [("f1", None), *((path, content) for path, content, _ in current)]
    )


def test_compaction_doubles_bucket_count_when_oversized(
    spark, hospital, tmp_path, monkeypatch
):
    options = [
        "--source",
        hospital,
        "--output",
        str(tmp_path),
        "--buckets",
        "3",
        "--mirror",
    ]
    main(["bucket_images", *options], spark)
    versions = VersionLog(spark, str(tmp_path))
    monkeypatch.setattr(image_buckets, "BUCKET_BYTES", versions.folder.size() // 10)
    assert_matches_sql(compact_images(spark, str(tmp_path)), STORED_FILES, hospital)
    assert versions.record()["buckets"] == 12


def test_store_must_exist_but_may_be_empty(spark, table, tmp_path):
    store = BucketedImageStore(spark, str(tmp_path))
    requested = table("path string", ("a",))
    with pytest.raises(MissingTableError):
        store.fetch(requested)
    store.update(table(FILE_SCHEMA))
    assert_rows(store.fetch(requested), [("a", None)])
