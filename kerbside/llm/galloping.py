"""Align two tokenisations of the same bytes by galloping intersection of their token end offsets."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from kerbside.llm.words import expand_counts

# Key lists are split into lanes of this size, so that one vectorised operation advances every lane of every text.
_KEYS_PER_LANE = 32


def galloping_search(
    values: np.ndarray, keys: np.ndarray, start: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """For each key, return the first index from ``start`` whose value is >= the key. Requires ``values[last] >= keys``.

    The stride doubles until it passes the key, then a binary search covers the final stride, so advancing ``d``
    positions takes about ``2 log d`` steps.
    """
    low, high, stride = start.copy(), start.copy(), 1
    advancing = np.flatnonzero(values[high] < keys)
    while len(advancing):
        low[advancing] = high[advancing] + 1
        high[advancing] = np.minimum(high[advancing] + stride, last[advancing])
        advancing = advancing[values[high[advancing]] < keys[advancing]]
        stride = 2 * stride
    unresolved = np.flatnonzero(low < high)
    while len(unresolved):
        middle = (low[unresolved] + high[unresolved]) // 2
        is_below = values[middle] < keys[unresolved]
        low[unresolved[is_below]], high[unresolved[~is_below]] = (
            middle[is_below] + 1,
            middle[~is_below],
        )
        unresolved = unresolved[low[unresolved] < high[unresolved]]
    return high


def search_sorted_runs(
    values: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
    start: np.ndarray,
    last: np.ndarray,
) -> np.ndarray:
    """Run ``galloping_search`` on concatenated sorted runs of ``counts[i]`` keys, resuming from each previous match."""
    run_idx, lane = expand_counts(-(-counts // _KEYS_PER_LANE))
    lane_start = (np.cumsum(counts) - counts)[run_idx] + _KEYS_PER_LANE * lane
    remaining, cursor, last = (
        counts[run_idx] - _KEYS_PER_LANE * lane,
        start[run_idx],
        last[run_idx],
    )
    ranks = np.empty(len(keys), np.int64)
    for step in range(_KEYS_PER_LANE):
        lane_start, remaining, cursor, last = (
            array[remaining > step] for array in (lane_start, remaining, cursor, last)
        )
        targets = keys[lane_start + step]
        ranks[lane_start + step] = match_idx = galloping_search(
            values, targets, cursor, last
        )
        cursor = match_idx + (values[match_idx] == targets)
    return ranks


@dataclass(frozen=True)
class Alignment:
    """The alignment between tokenisations A and B of a batch of texts. Each side's token indices span the whole batch.

    Group ``g`` ends with tokens ``a_last[g]`` and ``b_last[g]``. Link ``k`` records that the byte ranges of tokens
    ``a_linked[k]`` and ``b_linked[k]`` overlap. Groups and links are both in text order.
    """

    a_last: np.ndarray
    b_last: np.ndarray
    a_linked: np.ndarray
    b_linked: np.ndarray

    @classmethod
    def of(cls, a_lengths: pa.ListArray, b_lengths: pa.ListArray) -> "Alignment":
        """Align each text's two lists of token lengths, which must be positive and have the same sum."""
        sides = (a_lengths, b_lengths)
        end_offsets = np.concatenate(
            [np.cumsum(side.flatten().to_numpy()) for side in sides]
        )
        counts = np.array([side.value_lengths().to_numpy() for side in sides], np.int64)
        starts = np.cumsum(counts).reshape(counts.shape) - counts
        b_start = counts[0].sum()

        # Reorder so that row 0 is each text's shorter list (the probe side) and row 1 is its longer list.
        length_order = np.argsort(counts, axis=0, kind="stable")
        counts, starts = (
            np.take_along_axis(array, length_order, axis=0)
            for array in (counts, starts)
        )
        text_idx, position = expand_counts(counts[0])
        probe_idx = starts[0][text_idx] + position
        keys = end_offsets[probe_idx]
        match_idx = search_sorted_runs(
            end_offsets, keys, counts[0], starts[1], starts[1] + counts[1] - 1
        )
        is_shared = end_offsets[match_idx] == keys

        # A probe token overlaps the other side's tokens from where the previous probe token ended up to its own match.
        first_overlap = np.where(
            position == 0, starts[1][text_idx], np.roll(match_idx + is_shared, 1)
        )
        token_idx, step = expand_counts(match_idx - first_overlap + 1)

        def split_sides(
            left: np.ndarray, right: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            return np.minimum(left, right), np.maximum(left, right) - b_start

        return cls(
            *split_sides(probe_idx[is_shared], match_idx[is_shared]),
            *split_sides(probe_idx[token_idx], first_overlap[token_idx] + step)
        )
