from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows
from tests.llm.prose import (
    TEXT_SCHEMA,
    collect_by_id,
    generate_prose,
    with_clashing_columns,
)
from wardset.llm.substrings import (
    content_defined_chunks,
    gear_hashes,
    remove_repeated_passages,
)
from wardset.llm.texts import TextBlock


def chunks(*texts: str, reach: int = 20) -> list[str]:
    block = TextBlock(pa.array(texts))
    _, starts, ends = content_defined_chunks(block, reach)
    return [
        block.data[start:end].tobytes().decode() for start, end in zip(starts, ends)
    ]


GEAR_TABLE = [int(gear_hashes(np.array([byte]))[0]) for byte in range(256)]


def reference_chunks(text: str, reach: int = 20) -> list[str]:
    """Split after each byte ranked lowest within `reach` bytes, preferring whitespace, then character boundaries."""
    data, rolling_hash, ranks = text.encode(), 0, []
    for byte, next_byte in zip(data, data[1:] + b"\n"):
        rolling_hash = (2 * rolling_hash + GEAR_TABLE[byte]) % 2**16
        ranks.append((byte > 0x20, next_byte & 0xC0 == 0x80, rolling_hash // 4))
    positions = range(reach + 15, len(data) - reach)
    boundaries = [
        i + 1 for i in positions if ranks[i] == min(ranks[i - reach : i + reach + 1])
    ]
    return [
        data[start:end].decode()
        for start, end in pairwise([0, *boundaries, len(data)])
        if data
    ]


def reference_substring_dedup(rows: list[tuple], min_bytes: int = 100) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        deduped_text = run = ""
        for chunk in [*reference_chunks(text), ""]:
            if chunk and chunk in seen:
                run += chunk
            else:
                deduped_text = (
                    deduped_text + run * (len(run.encode()) < min_bytes) + chunk
                )
                run = ""
            seen.add(chunk)
        result.append((doc_id, deduped_text))
    return result


def test_gear_hashes_match_sequential_rolling_hash():
    data = np.frombuffer(generate_prose(0).encode(), np.uint8)
    rolling_hash, expected = 0, []
    for byte in data:
        rolling_hash = (
            2 * rolling_hash + int(gear_hashes(np.array([byte]))[0])
        ) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(st.text("abcé字😀 \n", max_size=200), min_size=1, max_size=4),
    st.integers(4, 20),
)
def test_chunking_is_lossless_and_independent_of_adjacent_texts(texts, reach):
    chunks_per_text = [chunks(text, reach=reach) for text in texts]
    assert ["".join(text_chunks) for text_chunks in chunks_per_text] == texts
    assert chunks_per_text == [reference_chunks(text, reach) for text in texts]
    assert chunks(*texts, reach=reach) == sum(chunks_per_text, [])


def test_insertion_changes_only_nearby_chunks():
    for text in (
        generate_prose(1, 2_000),
        generate_prose(1, 2_000, "east").replace(" ", ""),
    ):
        before, after = chunks(text), chunks(text[:500] + "x" + text[500:])
        assert len({len(chunk) for chunk in before}) > 10
        assert len(set(before) - set(after)) <= 3


def test_removes_duplicate_passages_and_preserves_unique_texts(table, large_scale):
    rows = [(n, generate_prose(n, 120)) for n in range(100)]
    passages = [generate_prose(-1 - n, 60) for n in range(50)]
    rows += [
        (n, f"{generate_prose(n, n % 40)} {passages[n % 50]} {generate_prose(-n)}")
        for n in range(100, 250)
    ]
    deduped = remove_repeated_passages(table(TEXT_SCHEMA, *rows))
    assert_rows(deduped.select("doc_id", "text"), reference_substring_dedup(rows))
    actual = collect_by_id(deduped)
    assert {n for n, row in actual.items() if row.removed_spans} == set(range(150, 250))


def test_edge_case_rows(table):
    passage = generate_prose("passage", 100, "east")
    long_text = generate_prose("long", 200_000)
    rows = [(1, None), (2, ""), (3, "short"), (4, "short"), (5, passage), (5, passage)]
    rows += [
        (6, f"😀 {passage} {generate_prose(6)} {passage}"),
        (None, passage),
        (7, long_text),
        (8, long_text),
    ]
    rows += [(9, generate_prose(9) * 3), (10, "again " * 500)]
    docs = with_clashing_columns(table(TEXT_SCHEMA, *rows))
    deduped = remove_repeated_passages(docs)
    assert deduped.columns == [
        *docs.columns,
        "removed_spans",
        "n_chunks",
    ] and deduped.count() == len(rows)
    actual = collect_by_id(deduped)
    for doc_id, text in rows:
        for span in reversed(actual[doc_id].removed_spans):
            text = text[: span.start] + text[span.end :]
        assert actual[doc_id].text == text
    span_counts = {
        n: len(row.removed_spans) for n, row in actual.items() if row.removed_spans
    }
    assert span_counts == {6: 2, 8: 1, 9: 1, 10: 1}
    assert (actual[8].text, actual[1].n_chunks, actual[3].n_chunks) == ("", 0, 1)


def test_empty_table(table):
    assert remove_repeated_passages(table(TEXT_SCHEMA)).isEmpty()
