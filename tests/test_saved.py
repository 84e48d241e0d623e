import random

import pytest

from tests.compare import assert_rows, values
from wardset.sources import saved
from wardset.sources.saved import SavedTable, materialize_table, save_table
from wardset.sources.tables import MissingTableError

ROW_SCHEMA = "id long, note string"


@pytest.fixture
def store(spark, tmp_path):
    return SavedTable(spark, str(tmp_path))


def test_failed_write_preserves_previous_version(spark, table, store):
    failing_df = spark.range(3).selectExpr(
        "id", "string(raise_error('stopped')) AS note"
    )
    with pytest.raises(Exception, match="stopped"):
        store.replace(failing_df)
    with pytest.raises(MissingTableError):
        store.read()
    store.replace(table(ROW_SCHEMA, (1, "a")))
    with pytest.raises(Exception, match="stopped"):
        store.upsert(failing_df, ["id"])
    assert_rows(store.read(), [(1, "a")])


def test_replace_does_not_delete_existing_files(table, store, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    store.replace(table(ROW_SCHEMA, (1, "a")))
    previous_df = store.read()
    store.replace(table(ROW_SCHEMA, (2, "b")))
    assert_rows(previous_df, [(1, "a")])
    assert_rows(store.read(), [(2, "b")])
    assert (tmp_path / "notes.txt").exists()
    assert store.superseded() == [str(tmp_path / "v00000001")]


def test_append_is_idempotent_for_repeated_tag(table, store):
    for tag in ("batch 0", "batch 1", "batch 1", None, None):
        store.append(table(ROW_SCHEMA, (1, tag)), tag)
    assert values(store.read(), "note") == [None, None, "batch 0", "batch 1"]


def test_compaction_preserves_upserted_and_appended_rows(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(saved, "MAX_PARTS", 3)
    upserted, appended = (
        SavedTable(spark, str(tmp_path / name)) for name in ("keyed", "log")
    )
    rng, written_rows = random.Random(0), []
    for batch_id, batch_size in enumerate([3000, 2, 5, 0, 3, 4]):
        keys = rng.sample(range(max(batch_size, 6)), batch_size)
        written_rows += (rows := [(key, f"{batch_id} {rng.random()}") for key in keys])
        upserted.upsert(table(ROW_SCHEMA, *rows).coalesce(1), ["id"], str(batch_id))
        appended.append(table(ROW_SCHEMA, *rows).coalesce(1))
    assert_rows(upserted.read(), list(dict(written_rows).items()))
    assert_rows(appended.read(), written_rows)
    assert upserted.has_tag("5")
    assert len(appended.read().inputFiles()) <= 3
    assert any("v00000001" in file for file in upserted.read().inputFiles())


def test_rejects_writes_with_mismatched_schema_or_key(table, store):
    store.replace(table(ROW_SCHEMA, (1, "a")))
    with pytest.raises(ValueError, match="columns"):
        store.append(table("id string, note string"))
    store.upsert(table("note string, id long", ("b", 1)), ["id"])
    assert_rows(store.read(), [(1, "b")])
    with pytest.raises(ValueError, match="another key"):
        store.append(table(ROW_SCHEMA))


@pytest.mark.parametrize("rows", [[], [("007", 1), ("b", 2)]])
def test_partitioned_tables_preserve_types_and_column_order(table, tmp_path, rows):
    df = table("part string, id long", *rows)
    result = save_table(df, str(tmp_path), "parts", partition_by=["part"])
    assert result.dtypes == df.dtypes
    assert_rows(result, rows)


def test_materialized_table_is_reused_only_when_settings_match(spark, store):
    assert not materialize_table(store, lambda: spark.range(1), {"a": 1, "b": 2})
    assert materialize_table(store, pytest.fail, {"b": 2, "a": 1})
    assert not materialize_table(store, lambda: spark.range(2), {"a": 1, "b": 3})
    assert store.read().count() == 2


def test_difference_tracks_changes_across_extend_revert_and_upsert(table, store):
    def get_diff_ids(version: str) -> list[list]:
        return [values(df, "id") for df in store.difference(version)]

    for row_id in (1, 2, 3):
        store.append(table(ROW_SCHEMA, (row_id, "a")), f"up to {row_id}")
    first_part, _, third_part = store.parts
    assert get_diff_ids(first_part) == [[1], [], [2, 3]]
    assert not store.extend(
        table("id string, note string"), "other columns", after=first_part
    )
    assert store.extend(table(ROW_SCHEMA, (4, "a")), "corrected", after=first_part)
    assert get_diff_ids(third_part) == [[1], [2, 3], [4]]
    store.revert(first_part)
    assert (store.parts, store.tag) == ([first_part], "up to 1")
    assert get_diff_ids(third_part) == [[1], [2, 3], []]
    store.upsert(table(ROW_SCHEMA, (1, "b")), ["id"])
    assert get_diff_ids(first_part) == [[], [1], [1]]
    assert get_diff_ids(store.version) == [[1], [], []]
