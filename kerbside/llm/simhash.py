"""SimHash fingerprints of word windows (Charikar, 2002), and multi-index hashing for Hamming distance search."""

import math
from dataclasses import dataclass
from itertools import accumulate, combinations

import numpy as np

from kerbside.llm.words import expand_counts

_BITS = 64
_MAX_BLOCK_BITS = 32


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each ``[start, end)`` window as the bitwise weighted majority of its word hashes."""
    coverage_deltas = np.bincount(starts, minlength=len(hashes) + 1) - np.bincount(
        ends, minlength=len(hashes) + 1
    )
    covered = np.flatnonzero(np.cumsum(coverage_deltas))
    signs = (
        np.unpackbits(hashes[covered].view(np.uint8)).view(np.int8).reshape(-1, _BITS)
        * 2
        - 1
    )
    prefix_sums = np.zeros((len(covered) + 1, _BITS), np.int32)
    np.cumsum(
        signs * weights[covered, None], axis=0, dtype=np.int32, out=prefix_sums[1:]
    )
    return np.packbits(
        prefix_sums[np.searchsorted(covered, ends)]
        > prefix_sums[np.searchsorted(covered, starts)]
    ).view(np.uint64)


def hamming_radius(similarity: float, recall: float) -> int:
    """Return the Hamming radius that achieves ``recall`` for pairs with the given Jaccard ``similarity``.

    Their cosine similarity is at least ``2 J / (1 + J)``, and each bit differs with probability ``angle / pi``.
    """
    flip_prob = math.acos(2 * similarity / (1 + similarity)) / math.pi
    pmf = (
        math.comb(_BITS, bits) * flip_prob**bits * (1 - flip_prob) ** (_BITS - bits)
        for bits in range(_BITS)
    )
    return next(
        (bits for bits, cdf in enumerate(accumulate(pmf)) if cdf >= recall), _BITS
    )


@dataclass(frozen=True)
class HammingIndex:
    """Finds every fingerprint of the same class within ``radius`` bits (Norouzi, Punjani and Fleet, 2012).

    Fingerprints within the radius differ by at most ``radius // blocks`` bits in at least one block. Each fingerprint
    is indexed under every value within that distance of each of its blocks, so a search needs only exact lookups.
    """

    fingerprints: np.ndarray
    radius: int
    blocks: int
    keys: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, classes: np.ndarray, radius: int, blocks: int
    ) -> "HammingIndex":
        """Build an index from fingerprints and their integer class labels."""
        if not (_BITS // _MAX_BLOCK_BITS <= blocks <= _BITS and radius >= 0):
            raise ValueError(
                "there must be 2 to 64 blocks, and the radius cannot be negative"
            )
        variants = []
        for exact_keys, width in zip(
            _block_keys(fingerprints, classes, blocks).T, np.diff(_block_edges(blocks))
        ):
            flip_masks = [
                sum(1 << bit for bit in bits)
                for count in range(radius // blocks + 1)
                for bits in combinations(range(width), count)
            ]
            variants.append(exact_keys[:, None] ^ np.array(flip_masks, np.uint64))
        keys = np.hstack(variants)
        order = np.argsort(keys, axis=None)
        return cls(
            fingerprints,
            radius,
            blocks,
            keys.ravel()[order],
            (order // keys.shape[1]).astype(np.int32),
        )

    def search(
        self, fingerprints: np.ndarray, classes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (query index, entry index) pairs whose fingerprints are within the radius."""
        keys = _block_keys(fingerprints, classes, self.blocks).ravel()
        match_starts = np.searchsorted(self.keys, keys)
        probe, rank = expand_counts(
            np.searchsorted(self.keys, keys, "right") - match_starts
        )
        queries = probe // self.blocks
        entries = self.entries[match_starts[probe] + rank]
        within_radius = (
            np.bitwise_count(fingerprints[queries] ^ self.fingerprints[entries])
            <= self.radius
        )
        return np.divmod(
            np.unique(queries[within_radius] << 32 | entries[within_radius]), 1 << 32
        )


def _block_edges(blocks: int) -> np.ndarray:
    return np.arange(blocks + 1, dtype=np.uint64) * _BITS // blocks


def _block_keys(
    fingerprints: np.ndarray, classes: np.ndarray, blocks: int
) -> np.ndarray:
    """Pack the class, block index and block bits into one integer key per fingerprint and block."""
    edges = _block_edges(blocks)
    values = fingerprints[:, None] >> edges[:-1] & ((1 << np.diff(edges)) - 1)
    table_ids = classes.astype(np.uint64)[:, None] * blocks + np.arange(
        blocks, dtype=np.uint64
    )
    return table_ids << _MAX_BLOCK_BITS | values
