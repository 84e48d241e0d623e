from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.compare import assert_rows, values
from tests.hospital import read_rows
from wardset.clinical.extract import CohortExtract
from wardset.plans.exploration import approx_distinct_keys, scan_sources
from wardset.sources.image_store import ImageFolder, ImageTable
from wardset.sources.sql import run_sql
from wardset.sources.tables import MissingTableError, Source, scan_table
from wardset.sources.workspace import (
    checkpoint_table,
    removing_intermediates,
    get_shared_folder,
    temporary_table,
)


def test_scan_table_reads_from_folders_and_catalogs(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "numbers"))
    spark.range(2).createOrReplaceGlobalTempView("numbers")
    assert scan_table(spark, str(tmp_path), "numbers").count() == 3
    assert scan_table(spark, "catalog:global_temp", "numbers").count() == 2


def test_missing_table_error_includes_table_name(spark, hospital):
    for source in (hospital, "catalog:default"):
        with pytest.raises(MissingTableError, match="prescriptions"):
            scan_sources(spark, source, ["prescriptions"])


def test_sql_parameters_are_bound_not_interpolated(spark, hospital):
    source = Source(spark, hospital)
    query = "SELECT label FROM {d_items} WHERE array_contains(:labels, label)"
    # Simulate a SQL injection attempt.
    payload = "x') OR true --"
    assert values(run_sql(source, query, {"labels": ["Scan", payload]}), "label") == [
        "Scan",
        "Scan",
    ]
    assert run_sql(source, query, {"labels": []}).count() == 0
    dst_gap = datetime(2024, 3, 10, 2, 30)
    assert_rows(
        run_sql(source, "SELECT :a, :b", {"a": payload, "b": dst_gap}),
        [(payload, dst_gap)],
    )


@pytest.mark.parametrize("data", ["sample", "hospital"])
def test_approx_distinct_keys_is_close_to_exact_count(spark, request, data):
    data_dir = request.getfixturevalue(data)
    tables = {
        name: read_rows(data_dir, name) for name in ("procedureevents", "chartevents")
    }
    estimates = approx_distinct_keys(spark, data_dir).collect()
    assert len(estimates) == 8
    for row in estimates:
        keys = [
            r[row.key_name]
            for r in tables[row.table_name]
            if r[row.key_name] is not None
        ]
        assert row.filled_rows == len(keys)
        assert row.distinct_estimate == pytest.approx(len(set(keys)), rel=0.05)


def test_approx_distinct_keys_handles_high_cardinality_and_all_null_columns(
    spark, tmp_path
):
    columns = (
        "id AS subject_id",
        "id % 3 AS hadm_id",
        "bigint(null) AS stay_id",
        "-id AS itemid",
    )
    spark.range(200_000).selectExpr(*columns).write.parquet(str(tmp_path / "events"))
    estimates = values(
        approx_distinct_keys(spark, str(tmp_path), ["events"]), "distinct_estimate"
    )
    assert estimates == pytest.approx([0, 3, 200_000, 200_000], rel=0.05)


def test_image_stores_return_null_for_missing_files(table, tmp_path):
    contents = {
        "a/b/one.jpg": b"1",
        "a/Two.JPG": b"2",
        "empty.jpg": b"",
        "a b/%41*.gz": b"3",
    }
    files = table("path string, content binary", *contents.items())
    (tmp_path / "outside").write_bytes(b"4")
    folder = ImageFolder(str(tmp_path / "chest röntgen"))
    assert folder.write(files) == 4

    paths = [
        *contents,
        "a/b/one.jpg",
        "a/Two.jpg",
        "a/b",
        "empty.jpg/x",
        "../outside",
        None,
    ]
    for store in (folder, ImageTable(files)):
        fetched = store.fetch(table("path string", *((path,) for path in paths)))
        assert_rows(fetched, [(path, contents.get(path)) for path in paths])


def test_image_folder_rejects_missing_directory_and_path_traversal(table, tmp_path):
    folder = ImageFolder(str(tmp_path / "images"))
    with pytest.raises(FileNotFoundError):
        folder.fetch(table("path string"))
    with pytest.raises(Exception, match="below the image folder"):
        folder.write(table("path string, content binary", ("../outside", b"")))
    assert not (tmp_path / "outside").exists()


def test_intermediate_tables_are_written_to_shared_folder(spark, tmp_path):
    shared_dir = str(get_shared_folder(spark)).removeprefix("file:")
    assert all(
        shared_dir in file for file in checkpoint_table(spark.range(5)).inputFiles()
    )
    with temporary_table(spark.range(5), spark) as df:
        files = [tmp_path / file.removeprefix("file://") for file in df.inputFiles()]
        assert df.count() == 5 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_cleanup_removes_intermediate_tables_but_preserves_cohort_tables(
    spark, hospital
):
    db = CohortExtract(spark, hospital)
    with removing_intermediates():
        stays = checkpoint_table(db["icustays"])
        count = stays.count()
    assert not any(
        Path(file.removeprefix("file://")).exists() for file in stays.inputFiles()
    )
    assert db["icustays"].count() == count > 0


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
