"""Vectorized edit distance threshold checks for pairs of lines.

The banded algorithm follows Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit distances" (2003).
"""

import numpy as np
import pyarrow as pa

from doorstep.llm.arrays import parent_indices
from doorstep.llm.words import TextBuffer

MAX_EDITS = 31
_CHARACTER_CLASSES = 32
_PAIRS_PER_BATCH = 1 << 16
_CELLS_PER_BATCH = 1 << 20


def code_points(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all lines and the line offsets into that array."""
    texts = TextBuffer(lines)
    return np.frombuffer(
        texts.raw.decode().encode("utf-32-le"), np.uint32
    ), texts.characters_before(texts.bounds)


def within_edits(
    max_edits: int, lines: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the line pairs whose Levenshtein distance, in code points, is at most ``max_edits``."""
    chars, offsets = code_points(lines)
    lengths = np.diff(offsets)
    bins = parent_indices(lengths) * _CHARACTER_CLASSES + chars % _CHARACTER_CLASSES
    histograms = (
        np.bincount(bins, minlength=len(lines) * _CHARACTER_CLASSES)
        .astype(np.int32)
        .reshape(len(lines), -1)
    )

    is_match = np.zeros(len(left), dtype=bool)
    candidates = np.flatnonzero(np.abs(lengths[left] - lengths[right]) <= max_edits)
    for start in range(0, len(candidates), _PAIRS_PER_BATCH):
        pairs = candidates[start : start + _PAIRS_PER_BATCH]
        # An edit changes at most two character counts, each by one.
        pairs = pairs[
            np.abs(histograms[left[pairs]] - histograms[right[pairs]]).sum(axis=1)
            <= 2 * max_edits
        ]
        swap = lengths[left[pairs]] < lengths[right[pairs]]
        longer = np.where(swap, right[pairs], left[pairs])
        shorter = np.where(swap, left[pairs], right[pairs])
        prefix = _common_affix_length(
            chars, offsets[longer], offsets[shorter], lengths[shorter], 1
        )
        suffix = _common_affix_length(
            chars,
            offsets[longer + 1] - 1,
            offsets[shorter + 1] - 1,
            lengths[shorter] - prefix,
            -1,
        )
        trimmed_len = lengths[shorter] - prefix - suffix
        len_diff = lengths[longer] - lengths[shorter]
        distance = _banded_distance(
            chars,
            offsets[longer] + prefix,
            offsets[shorter] + prefix,
            trimmed_len,
            len_diff,
            max_edits,
        )
        is_match[pairs] = distance <= max_edits
    return is_match


def _common_affix_length(
    chars: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray, direction: int
) -> np.ndarray:
    """Count consecutive matching code points from offsets ``a`` and ``b`` in ``direction``, up to ``limit``."""
    affix_length, active, stride = (
        np.zeros(len(a), dtype=np.int64),
        np.flatnonzero(limit > 0),
        16,
    )
    while len(active):
        stride = min(2 * stride, max(_CELLS_PER_BATCH // len(active), 1))
        steps = affix_length[active, None] + np.arange(stride)
        a_chars, b_chars = (
            chars.take(start[active, None] + direction * steps, mode="clip")
            for start in (a, b)
        )
        stop_mask = (a_chars != b_chars) | (steps >= limit[active, None])
        finished = stop_mask.any(axis=1)
        affix_length[active] += np.where(finished, stop_mask.argmax(axis=1), stride)
        active = active[~finished]
    return affix_length


def _banded_distance(
    chars: np.ndarray,
    long_start: np.ndarray,
    short_start: np.ndarray,
    short_len: np.ndarray,
    len_diff: np.ndarray,
    k: int,
) -> np.ndarray:
    """Compute the edit distance for each pair of substrings. The result is exact only up to ``k``.

    Compares ``short_len`` code points at ``short_start`` with ``short_len + len_diff`` at ``long_start``.

    Bit vectors of one machine word encode the +1 and -1 deltas between adjacent cells for the 2k + 1 diagonals
    around the main diagonal. The distance is tracked along the diagonal that ends in the last cell. It never
    decreases, so a pair terminates early as soon as it exceeds ``k``.
    """
    diagonals = np.arange(-k, k + 1)
    band_mask = np.uint64((1 << 2 * k + 1) - 1)
    bits = np.uint64(1) << np.arange(2 * k + 1, dtype=np.uint64)
    distance = len_diff.copy()
    active = np.flatnonzero(short_len > 0)
    vert_neg = np.full(len(active), (1 << k) - 1, dtype=np.uint64)
    vert_pos = band_mask & ~vert_neg
    column = 0
    while len(active):
        rows = column + diagonals
        equal = (
            chars.take(long_start[active, None] + rows, mode="clip")
            == chars[short_start[active] + column, None]
        )
        matches = (equal & (rows >= 0)) @ bits
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
        distance[active] += diag_zero & bits[k + len_diff[active]] == 0
        column += 1
        still_active = (distance[active] <= k) & (column < short_len[active])
        active = active[still_active]
        vert_pos = vert_pos[still_active]
        vert_neg = vert_neg[still_active]
    return distance
