import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wardset.llm.shingles import shingle_sets
from wardset.llm.texts import Ragged, TextBlock, find_sorted, iter_batch_slices

texts = st.lists(
    st.text("abAé字😀9.\x00\xa0 \t\n", max_size=40), min_size=1, max_size=6
)


def to_lists(ragged: Ragged) -> list[list]:
    return ragged.to_arrow().to_pylist()


def assert_hashes_one_to_one(hashes: Ragged, expected: list[list[str]]) -> None:
    assert hashes.sizes.tolist() == [len(words) for words in expected]
    pairs = set(zip(hashes.values.tolist(), sum(expected, [])))
    assert (
        len(pairs)
        == len({value for value, _ in pairs})
        == len({word for _, word in pairs})
    )


@settings(deadline=None)
@given(texts)
def test_hashes_are_equal_iff_words_are_equal(texts):
    block = TextBlock(pa.array(["sliced off", *texts])[1:])
    assert_hashes_one_to_one(
        block.words(), [re.findall(r"[^ \t-\r]+", text) for text in texts]
    )
    assert_hashes_one_to_one(
        block.terms(), [re.findall(r"\w+", text) for text in texts]
    )


def test_long_word_hash_depends_on_chunk_order():
    a, b = "abcdefgh", "ijklmnop"
    assert (
        len(set(TextBlock(pa.array([f"{a}{b} {b}{a} {a}{b}\0 {a}"])).words().values))
        == 4
    )


@settings(deadline=None)
@given(texts, st.integers(1, 5))
def test_shingles_do_not_cross_text_boundaries(texts, width):
    batched = to_lists(shingle_sets(pa.array(texts), width))
    assert batched == [
        to_lists(shingle_sets(pa.array([text]), width))[0] for text in texts
    ]


def test_ragged_distinct_and_reduce_operate_per_list():
    ragged = Ragged.from_arrow(pa.array([[], [3, 1, 3], [3], [], [2, 2], []]))
    distinct, counts = ragged.distinct()
    assert to_lists(distinct) == [[], [1, 3], [3], [], [2], []]
    assert counts.tolist() == [1, 2, 1, 2]
    assert ragged.reduce().tolist() == [0, 7, 3, 0, 4, 0]


def test_slices_cover_batch_without_splitting_texts():
    batch = pa.array(["", "x" * 2_000_000, *["short"] * 5_000])
    sub_batches = [batch[batch_slice] for batch_slice in iter_batch_slices(batch)]
    assert len(sub_batches) > 2 and pa.concat_arrays(sub_batches) == batch
    assert not list(iter_batch_slices(batch[:0]))


def test_find_sorted_returns_array_length_for_missing_values():
    assert find_sorted(np.array([2, 5]), np.array([1, 2, 5, 9])).tolist() == [
        2,
        0,
        1,
        2,
    ]
