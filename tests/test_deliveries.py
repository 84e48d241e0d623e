"""Tests for incrementally loading new source files into a saved database."""

import os
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.compare import assert_matches_sql, assert_rows, values
from wardset.clinical import build
from wardset.clinical.build import DatabaseBuild
from wardset.clinical.database import Database
from wardset.clinical.schema import SOURCE_TABLES
from wardset.clinical.settings import Settings
from wardset.plans import extraction_sql
from wardset.plans.database import append_deliveries, compact_database
from wardset.sources import saved
from wardset.sources.tables import Source

ITEMS_ONLY = Settings(tables=["d_items"])


def write_source_table(arrow_table: pa.Table, table_dir: Path, name: str) -> None:
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, table_dir / f"{name}.parquet")


@contextmanager
def unreadable(files: list[Path]):
    """Temporarily corrupt the files, preserving their size and modification time."""

    def overwrite_preserving_mtime(file: Path, content: bytes) -> None:
        file_stat = file.stat()
        file.write_bytes(content)
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    originals = {file: file.read_bytes() for file in files}
    for file, content in originals.items():
        overwrite_preserving_mtime(file, bytes(len(content)))
    yield
    for file, content in originals.items():
        overwrite_preserving_mtime(file, content)


def test_new_events_are_appended_without_reading_earlier_files(
    spark, hospital, tmp_path, monkeypatch
):
    source = tmp_path / "raw"
    db_dir = tmp_path / "db"
    event_tables = ("chartevents", "procedureevents")
    raw_tables = {
        name: pq.read_table(f"{hospital}/{name}.parquet") for name in SOURCE_TABLES
    }

    def ingest():
        return append_deliveries(spark, str(source), str(db_dir), vectors=None)

    for name, rows in raw_tables.items():
        write_source_table(
            rows[:300] if name in event_tables else rows,
            source / f"{name}.parquet",
            "first",
        )
    initial_counts = {row.table_name: row.row_count for row in ingest().collect()}

    with unreadable(list(source.rglob("first.parquet"))):
        write_source_table(
            raw_tables["chartevents"][300:], source / "chartevents.parquet", "second"
        )
        with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
            # Simulate a failure after appending to the table but before publishing.
            patched.setattr(build, "publish", lambda *_, **__: 1 / 0)
            ingest()
        write_source_table(
            raw_tables["procedureevents"][300:],
            source / "procedureevents.parquet",
            "second",
        )
        report = ingest().collect()
    assert {row.table_name for row in report if row.rows_added} == set(event_tables)
    assert all(
        r.row_count - r.rows_added == initial_counts[r.table_name] for r in report
    )

    # Add an icustay_detail file that leaves the cohort unchanged.
    with unreadable(
        [
            file
            for name in event_tables
            for file in (source / f"{name}.parquet").iterdir()
        ]
    ):
        write_source_table(
            raw_tables["icustay_detail"][:0],
            source / "icustay_detail.parquet",
            "second",
        )
        ingest()
    db = Database.load(spark, str(db_dir))
    assert_matches_sql(db["chartevents"], extraction_sql.MEASUREMENTS, hospital)
    assert_matches_sql(db["procedureevents"], extraction_sql.PROCEDURES, hospital)
    parts = {
        Path(file).parent.name
        for name in event_tables
        for file in db[name].inputFiles()
    }
    assert parts == {"v00000001", "v00000002"}


def test_appends_only_new_files_with_matching_schema(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(saved, "MAX_PARTS", 1)
    items_dir = tmp_path / "raw files" / "d_items"

    def run_build() -> tuple[list, int]:
        df = DatabaseBuild(spark, items_dir.parent, tmp_path / "db", ITEMS_ONLY).run()[
            "d_items"
        ]
        return sorted(df.collect()), len(
            {Path(file).parent for file in df.inputFiles()}
        )

    write_source_table(pa.table({"itemid": [1]}), items_dir / "day=1", "a")
    assert run_build() == ([(1, 1)], 1)
    write_source_table(pa.table({"itemid": [2]}), items_dir / "day=2", "b [copy] {1}")
    assert run_build() == ([(1, 1), (2, 2)], 2)
    write_source_table(pa.table({"itemid": [3]}), items_dir / "day=1", "a")
    write_source_table(pa.table({"itemid": [4]}), items_dir / "day=2", "c")
    assert run_build() == ([(2, 2), (3, 1), (4, 2)], 1)
    write_source_table(pa.table({"itemid": [5]}), items_dir / "day=late", "d")
    assert run_build() == ([(2, "2"), (3, "1"), (4, "2"), (5, "late")], 1)


def test_compaction_merges_small_parts_and_allows_further_appends(spark, tmp_path):
    db_dir = str(tmp_path / "db")

    def ingest(item_ids: range) -> DataFrame:
        write_source_table(
            pa.table({"itemid": item_ids}), tmp_path / "d_items", str(item_ids.start)
        )
        return append_deliveries(spark, str(tmp_path), db_dir, ITEMS_ONLY)

    for item_ids in range(5_000), range(5_000, 5_001), range(5_001, 5_002):
        ingest(item_ids)
    assert_rows(compact_database(spark, db_dir), [("d_items", 2)])
    with unreadable(list((tmp_path / "d_items").iterdir())):
        assert_rows(ingest(range(5_002, 5_005)), [("d_items", 5_005, 3, 0)])
    assert values(Database.load(spark, db_dir)["d_items"], "itemid") == list(
        range(5_005)
    )


def test_file_added_after_listing_is_deferred_to_next_update(spark, tmp_path):
    write_source_table(pa.table({"itemid": [1]}), tmp_path / "d_items", "a")
    source = Source(spark, str(tmp_path))
    initial_listing = source.listing("d_items")
    write_source_table(pa.table({"itemid": [2]}), tmp_path / "d_items", "b")
    assert values(source["d_items"], "itemid") == [1]
    assert_rows(
        Source(spark, str(tmp_path)).delivered_since("d_items", initial_listing), [(2,)]
    )


def test_modified_or_deleted_file_does_not_reprocess_earlier_deliveries(
    spark, tmp_path
):
    items_dir = tmp_path / "d_items"
    db_dir = tmp_path / "db"

    def ingest(**files: list[int]) -> tuple:
        for name, item_ids in files.items():
            write_source_table(pa.table({"itemid": item_ids}), items_dir, name)
        report = append_deliveries(
            spark, str(tmp_path), str(db_dir), ITEMS_ONLY
        ).first()
        item_ids = values(Database.load(spark, str(db_dir))["d_items"], "itemid")
        assert report.row_count == len(item_ids)
        return item_ids, report.rows_added, report.rows_removed

    for delivery in {"a": [1]}, {"b": [2]}, {"c": [3, 4]}, {"d": [5]}:
        ingest(**delivery)
    with unreadable([items_dir / "a.parquet", items_dir / "b.parquet"]):
        assert ingest(c=[3, 6, 7]) == ([1, 2, 3, 5, 6, 7], 2, 1)
        (items_dir / "c.parquet").unlink()
        assert ingest() == ([1, 2, 5], 0, 3)
        (items_dir / "d.parquet").unlink()
        assert ingest() == ([1, 2], 0, 1)
        assert ingest() == ([1, 2], 0, 0)
        assert ingest(e=[2]) == ([1, 2, 2], 1, 0)
    assert ingest(a=[0]) == ([0, 2, 2], 1, 1)


@pytest.mark.parametrize("layout", ["parquet", "orc PARTITIONED BY (label)"])
def test_catalog_table_is_loaded_incrementally_from_new_files(spark, tmp_path, layout):
    namespace = f"delivered_{layout.split()[0]}"
    items_dir = tmp_path / "raw files"
    spark.sql(f"CREATE DATABASE {namespace}")
    schema = "(itemid long, label string)"
    spark.sql(
        f"CREATE TABLE {namespace}.d_items {schema} USING {layout} LOCATION '{items_dir}'"
    )

    def ingest(mode: str, row: tuple) -> DataFrame:
        spark.sql(f"INSERT {mode} {namespace}.d_items VALUES {row}")
        build = DatabaseBuild(
            spark, f"catalog:{namespace}", tmp_path / "db", ITEMS_ONLY
        )
        return build.run()["d_items"]

    rows = [(1, "Scan"), (2, "Scan"), (3, "Dose [50%] {a} + é")]
    assert_rows(ingest("INTO", rows[0]), rows[:1])
    for count in (2, 3):
        with unreadable(list(items_dir.rglob("part-*"))):
            assert_rows(ingest("INTO", rows[count - 1]), rows[:count])
    assert_rows(ingest("OVERWRITE", rows[0]), rows[:1])
