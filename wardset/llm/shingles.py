"""Task-local steps of the Jaccard join: shingling texts and comparing blocks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardset.llm.texts import Ragged, TextBlock, window_hashes

LINKS_SCHEMA = "set_id long, links long, first_id long, root_id long"

_MAX_MATRIX_CELLS = 1 << 22


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A non-blank text with fewer than ``width`` words yields a single shingle.
    """
    words = TextBlock(pc.ascii_lower(texts)).words()
    pad_positions = np.repeat(words.bounds[1:], width - 1)
    hashes = window_hashes(np.insert(words.values, pad_positions, 0), width).view(
        np.int64
    )
    windows = Ragged.of_sizes(hashes, words.sizes + width - 1)
    num_shingles = np.maximum(words.sizes - width + 1, words.sizes > 0)
    return windows.where(
        windows.places < np.repeat(num_shingles, windows.sizes)
    ).distinct()[0]


def link_blocks(sets: pa.Table, percent: int) -> pa.Table:
    """Compare sets across two blocks, distinguished by ``is_right``, or within a single block.

    For each set with a match, return the number of linked documents and a representative document
    of its local connected component. The pairs themselves never leave the task.
    """
    shared = Ragged.from_arrow(sets["shared"])
    size, copies, first_id = (
        sets[name].to_numpy() for name in ("size", "copies", "first_id")
    )
    is_right = sets["is_right"].to_numpy()

    def meets_threshold(
        overlaps: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        return (100 + percent) * overlaps >= percent * np.add.outer(
            size[rows], size[columns]
        )

    # Filter group pairs: their prefixes must overlap and their sizes must allow a match.
    _, first_rows, group = np.unique(
        sets["group"].to_numpy(), return_index=True, return_inverse=True
    )
    prefix_lengths = np.zeros(len(size), np.int64)
    prefix_lengths[first_rows] = sets["prefix_length"].to_numpy()[first_rows]
    prefixes = shared.where(shared.places < np.repeat(prefix_lengths, shared.sizes))
    max_overlaps = np.minimum.outer(shared.sizes[first_rows], shared.sizes[first_rows])
    group_pairs = (
        _intersection_sizes(prefixes, first_rows, first_rows) > 0
    ) & meets_threshold(max_overlaps, first_rows, first_rows)

    # Expand the remaining group pairs into candidate set pairs.
    candidates = group_pairs[np.ix_(group, group)]
    candidates = (
        candidates & np.outer(~is_right, is_right)
        if is_right.any()
        else np.triu(candidates, 1)
    )
    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))

    # Verify the candidates against their full sets.
    verified = meets_threshold(
        _intersection_sizes(shared, rows, columns), rows, columns
    )
    row_idx, column_idx = np.nonzero(verified & candidates[np.ix_(rows, columns)])
    src = np.concatenate([rows[row_idx], columns[column_idx]])
    dst = np.concatenate([columns[column_idx], rows[row_idx]])

    link_counts = np.bincount(src, copies[dst], len(size)).astype(np.int64)
    root_id = first_id[_connected_components(len(size), src, dst)]
    result = {
        "set_id": sets["set_id"],
        "links": link_counts,
        "first_id": first_id,
        "root_id": root_id,
    }
    return pa.table(result).filter(link_counts > 0)


def _intersection_sizes(
    sets: Ragged, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the matrix of intersection sizes between the sets at ``rows`` and ``columns``."""
    distinct, value_idx = np.unique(sets.values, return_inverse=True)
    set_idx, num_sets = sets.rows, len(sets.sizes)
    chunk_size = max(1, min(len(distinct), _MAX_MATRIX_CELLS // num_sets))
    overlaps = np.zeros((len(rows), len(columns)), np.int64)
    for start in range(0, len(distinct) if overlaps.size else 0, chunk_size):
        in_chunk = (value_idx >= start) & (value_idx < start + chunk_size)
        membership = np.zeros((num_sets, chunk_size), np.float32)
        membership[set_idx[in_chunk], value_idx[in_chunk] - start] = 1
        overlaps += (membership[rows] @ membership[columns].T).astype(np.int64)
    return overlaps


def _connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's component. Edges must be listed in both directions."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots
