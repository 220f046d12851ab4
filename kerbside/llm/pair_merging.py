"""Vectorised byte-pair merging over a batch of sequences.

The sequences are concatenated into one symbol array. In each iteration, every sequence merges the occurrences of its
lowest-ranked pair. Sequences with no mergeable pairs left have their length recorded and are removed from the array.
"""

from functools import cached_property
from heapq import heappop, heappush

import numpy as np
import pandas as pd

from kerbside.llm.words import run_starts

# Sentinels for the end of a sequence and for the rank of a pair with no merge rule.
END = -1
_NO_RANK = np.iinfo(np.uint32).max
# Above this many deferred merges, fall back to a heap: one pass over the sequence per merge would take quadratic time.
_MOST_WAITING = 32


class BpeMerges:
    """BPE merge table in which ``left[i]`` and ``right[i]`` merge into ``merged[i]`` with rank ``ranks[i]``.

    Results are equivalent to always merging the leftmost lowest-ranked pair. Ranks may tie, and several merges may
    produce the same token. Ranks default to list order, and a token must be produced earlier in the list than its use.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        merged: np.ndarray,
        ranks: np.ndarray | None = None,
    ):
        ranks = np.arange(len(merged)) if ranks is None else ranks
        self._pairs = pd.Index(_pair_keys(left, right))
        self._merged = merged
        if not self._pairs.is_unique:
            raise ValueError("a pair must have only one merge")
        # get_indexer returns -1 for a missing pair, which selects the trailing _NO_RANK.
        self._rank_at = np.append(ranks, _NO_RANK).astype(np.uint32)
        max_rank_by_token = pd.Series(ranks).groupby(merged).max()
        self._may_outrank = any(
            (max_rank_by_token.reindex(side).to_numpy() >= ranks).any()
            for side in (left, right)
        )
        first_symbol = {}
        last_symbol = {}
        boundary_pairs = set()
        undefined_tokens = set(merged.tolist())
        for lhs, rhs, token in zip(left.tolist(), right.tolist(), merged.tolist()):
            if lhs in undefined_tokens or rhs in undefined_tokens:
                raise ValueError("every token must be made before a merge uses it")
            undefined_tokens.discard(token)
            first_symbol[token], last_symbol[token] = first_symbol.get(
                lhs, lhs
            ), last_symbol.get(rhs, rhs)
            boundary_pairs.add((last_symbol.get(lhs, lhs), first_symbol.get(rhs, rhs)))
        # Pairs of base symbols that can occur at the boundary between the two sides of a merge.
        self._seams = pd.Index(
            _pair_keys(*np.array(sorted(boundary_pairs), np.int64).reshape(-1, 2).T)
        )

    def surviving_symbols(self, symbols: np.ndarray) -> np.ndarray:
        """Return the token count of each ``END``-terminated sequence after applying all merges."""
        # Each distinct merge costs an iteration, so first split long sequences at boundaries that no merge can span.
        is_end = symbols == END
        next_ids = np.roll(symbols, -1)
        is_split = (
            (self._seams.get_indexer(_pair_keys(symbols, next_ids)) < 0)
            & ~is_end
            & (next_ids != END)
        )
        counts = self._merge(np.insert(symbols, np.flatnonzero(is_split) + 1, END))
        return np.diff(np.cumsum(counts)[is_end[is_end | is_split]], prepend=0)

    def _merge(self, symbols: np.ndarray) -> np.ndarray:
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        counts = np.zeros(np.count_nonzero(symbols == END), np.int64)
        active_seqs = np.arange(len(counts))
        while len(active_seqs):
            ends = np.flatnonzero(symbols == END) + 1
            sizes = np.diff(ends, prepend=0)
            counts[active_seqs] = sizes - 1
            min_ranks = np.minimum.reduceat(ranks, ends - sizes)

            target_ranks = np.repeat(min_ranks, sizes)
            keep_mask = target_ranks != _NO_RANK
            positions = _drop_overlaps(
                np.flatnonzero(keep_mask & (ranks == target_ranks))
            )
            merged = self._merged[
                self._pairs.get_indexer(
                    _pair_keys(symbols[positions], symbols[positions + 1])
                )
            ]
            if self._may_outrank:
                seq_ids = np.searchsorted(ends, positions, "right")
                can_merge = self._in_turn(
                    symbols, positions, merged, ranks[positions], seq_ids
                )
                for seq_id in np.flatnonzero(
                    np.bincount(seq_ids[~can_merge]) > _MOST_WAITING
                ):
                    span = slice(ends[seq_id] - sizes[seq_id], ends[seq_id])
                    counts[active_seqs[seq_id]] = self._merge_singly(
                        symbols[span].tolist()
                    )
                    min_ranks[seq_id], keep_mask[span] = _NO_RANK, False
                positions = positions[can_merge]
                merged = merged[can_merge]
            active_seqs = active_seqs[min_ranks != _NO_RANK]
            symbols[positions], keep_mask[positions + 1] = merged, False
            is_new = np.zeros(len(symbols), bool)
            is_new[positions] = True

            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            positions = np.flatnonzero(is_new[keep_mask])
            changed = np.concatenate([positions - 1, positions])
            ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
        return counts

    def _in_turn(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        merged: np.ndarray,
        ranks: np.ndarray,
        seq_ids: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the merges that can be applied in the same iteration.

        In each sequence, these run up to and including the first merge that creates a pair of equal or lower rank.
        """
        previous = np.where(
            np.diff(positions, prepend=positions[:1]) == 2,
            np.roll(merged, 1),
            symbols[positions - 1],
        )
        preempts = (
            np.minimum(
                self._ranks(previous, merged),
                self._ranks(merged, symbols[positions + 2]),
            )
            <= ranks
        )
        prior_preemptions = np.cumsum(preempts) - preempts
        return prior_preemptions == prior_preemptions[np.searchsorted(seq_ids, seq_ids)]

    def _merge_singly(self, symbols: list[int]) -> int:
        """Merge one ``END``-terminated sequence using a priority queue and return its token count."""
        heap, count = [], len(symbols) - 1
        prev_pos = list(range(-1, count))
        next_pos = list(range(1, count + 2))

        def push_pair(pos: int) -> None:
            pair = symbols[pos], symbols[next_pos[pos]]
            if merge := self._by_pair.get(pair):
                heappush(heap, (merge[0], pos, pair, merge[1]))

        for pos in range(count):
            push_pair(pos)
        while heap:
            _, pos, pair, token = heappop(heap)
            if (symbols[pos], symbols[right_pos := next_pos[pos]]) == pair:
                symbols[pos], symbols[right_pos], count = token, END, count - 1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_pair(pos)
                if pos:
                    push_pair(prev_pos[pos])
        return count

    @cached_property
    def _by_pair(self) -> dict[tuple[int, int], tuple[int, int]]:
        pairs = (divmod(key, 1 << 32) for key in self._pairs)
        return dict(zip(pairs, zip(self._rank_at.tolist(), self._merged.tolist())))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._rank_at[self._pairs.get_indexer(_pair_keys(left, right))]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Drop overlapping pairs in a run such as ``aaaaa`` by keeping every other position, starting from the left."""
    run_start = np.maximum.accumulate(
        np.where(run_starts(positions - np.arange(len(positions))), positions, 0)
    )
    return positions[(positions - run_start) % 2 == 0]
