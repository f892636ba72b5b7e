"""In-memory all-pairs comparison of a small number of sets within a single task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

MAX_MATRIX_CELLS = 1 << 22


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the square matrix of pairwise intersection sizes. Each set is an array of distinct integers."""
    sizes = [len(elements) for elements in sets]
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    elements, set_indices = (
        elements[order],
        np.repeat(np.arange(len(sets)), sizes)[order],
    )

    # Elements found in only one set contribute to no intersection, so they get no incidence matrix column.
    equals_previous = np.zeros(len(elements) + 1, dtype=bool)
    equals_previous[1:-1] = elements[1:] == elements[:-1]
    is_shared = equals_previous[:-1] | equals_previous[1:]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    set_indices = set_indices[is_shared]

    counts = np.zeros((len(sets), len(sets)), dtype=np.int64)
    n_columns = columns.max(initial=-1) + 1
    chunk_width = max(1, MAX_MATRIX_CELLS // len(sets))
    for first_column in range(0, n_columns, chunk_width):
        start, stop = np.searchsorted(
            columns, [first_column, first_column + chunk_width]
        )
        incidence = np.zeros(
            (len(sets), min(chunk_width, n_columns - first_column)), dtype=np.float32
        )
        incidence[set_indices[start:stop], columns[start:stop] - first_column] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(counts, sizes)
    return counts


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric boolean adjacency matrix with the lowest row index in its connected component."""
    roots = np.arange(len(adjacency))
    if adjacency[0, 1:].all():
        return np.zeros_like(roots)
    src, dst = np.nonzero(adjacency)
    while (roots_differ := roots[src] != roots[dst]).any():
        src, dst = src[roots_differ], dst[roots_differ]
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
