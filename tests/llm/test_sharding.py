from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from tests.compare import assert_rows
from tests.llm.prose import (
    TEXT_SCHEMA,
    collect_by_id,
    generate_prose,
    with_clashing_columns,
)
from wardset.llm.sharding import assign_shards, build_shard_directory, write_shards

ROWS = [(n, generate_prose(n, 400 if n % 25 == 0 else 10, "south")) for n in range(400)]


def reference_shard_ids(docs, max_bytes: int) -> dict[int, int]:
    """Map document IDs to shard IDs by inserting rows sequentially and splitting buckets on overflow."""
    buckets = {"": []}
    for row in docs.selectExpr(
        "doc_id", "text", "xxhash64(doc_id, text) AS hash"
    ).collect():
        bits = format(row.hash % 2**64, "064b")
        prefix = next(prefix for prefix in buckets if bits.startswith(prefix))
        buckets[prefix].append((bits, row.doc_id, len(row.text.encode())))
        while oversized := [
            p for p, b in buckets.items() if b[1:] and sum(e[2] for e in b) > max_bytes
        ]:
            entries = buckets.pop(oversized[0])
            for child_prefix in (oversized[0] + "0", oversized[0] + "1"):
                buckets[child_prefix] = [
                    entry for entry in entries if entry[0].startswith(child_prefix)
                ]
    return {
        entry[1]: int("1" + prefix, 2)
        for prefix, bucket in buckets.items()
        for entry in bucket
    }


def collect_shard_ids(docs, max_bytes: int) -> dict[int, int]:
    assigned = assign_shards(docs, build_shard_directory(docs, max_bytes))
    return {doc_id: row.shard_id for doc_id, row in collect_by_id(assigned).items()}


@pytest.mark.parametrize("max_bytes", [2_000, 9_000, 10**9])
def test_shards_match_sequential_insertion(table, max_bytes):
    docs = table(TEXT_SCHEMA, *ROWS)
    assert collect_shard_ids(docs, max_bytes) == reference_shard_ids(docs, max_bytes)


def test_adding_documents_only_splits_shards(table):
    before, after = (
        collect_shard_ids(table(TEXT_SCHEMA, *rows), 9_000)
        for rows in (ROWS[:250], ROWS)
    )
    assert all(bin(after[n]).startswith(bin(shard)) for n, shard in before.items())
    assert set(before.values()) & set(after.values())


def test_writes_edge_case_rows_intact_with_one_file_per_shard(
    table, tmp_path, large_scale
):
    edge_cases = [(500, None), (501, ""), (None, "a"), (None, "b"), (502, "x" * 10**6)]
    edge_cases += [(503, "y" * 99)] * 99
    docs = with_clashing_columns(table(TEXT_SCHEMA, *ROWS, *edge_cases))
    saved, directory = write_shards(docs, str(tmp_path), 9_000)
    assert_rows(saved.drop("shard_id"), docs.collect())
    rows, sizes = saved.collect(), Counter()
    for row in rows:
        sizes[row.shard_id] += len((row.text or "").encode())
    assert {row.shard_id: row.n_bytes for row in directory.collect()} == sizes
    oversized = {row.shard_id for row in directory.where("oversized").collect()}
    assert oversized == {shard for shard, size in sizes.items() if size > 9_000}
    assert {row.doc_id for row in rows if row.shard_id in oversized} == {502, 503}
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(sizes)


def test_empty_table_has_no_shards_and_existing_output_is_not_overwritten(
    table, tmp_path
):
    saved, directory = write_shards(table(TEXT_SCHEMA), str(tmp_path), 100)
    assert saved.isEmpty() and directory.isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(table(TEXT_SCHEMA), str(tmp_path), 100)
