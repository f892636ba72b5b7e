"""Bounded Levenshtein distance for small edit thresholds."""

from __future__ import annotations

from bisect import bisect_left


def is_within_edit_distance(first: str, second: str, max_edits: int) -> bool:
    """Check whether two strings differ by at most `max_edits` character insertions, deletions and substitutions.

    Uses the banded bit-vector algorithm from Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and Damerau
    Edit Distances" (2003). For each column of the distance matrix, only the cells near the diagonal are stored, as
    bit vectors of positive and negative vertical deltas, so the running time is linear in the string length.
    """
    if abs(len(first) - len(second)) > max_edits:
        return False
    first, second = _strip_common_prefix(first, second)
    first, second = _strip_common_prefix(first[::-1], second[::-1])

    band_mask = (1 << 2 * max_edits + 1) - 1
    high_bit = 1 << 2 * max_edits
    final_diagonal = 1 << max_edits + len(first) - len(second)
    distance = abs(len(first) - len(second))
    vert_neg = (1 << max_edits) - 1
    vert_pos = band_mask ^ vert_neg
    # Maps each character of `first` to the column where it last entered the band and its match mask at that column.
    match_masks: dict[str, tuple[int, int]] = {}
    for column in range(-max_edits, len(second)):
        if column + max_edits < len(first):
            last_column, mask = match_masks.get(first[column + max_edits], (column, 0))
            match_masks[first[column + max_edits]] = (
                column,
                mask >> column - last_column | high_bit,
            )
        if column < 0:
            continue
        last_column, mask = match_masks.get(second[column], (column, 0))
        matches = mask >> column - last_column
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        if not diag_zero & final_diagonal:
            distance += 1
            if distance > max_edits:
                return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return True


def _strip_common_prefix(first: str, second: str) -> tuple[str, str]:
    lengths = range(1, min(len(first), len(second)) + 1)
    prefix_length = bisect_left(
        lengths, True, key=lambda length: not first.startswith(second[:length])
    )
    return first[prefix_length:], second[prefix_length:]
