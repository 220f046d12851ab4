"""Sets of word shingles, and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm.words import GOLDEN_RATIO_64, Words, run_starts, mix64, window_hashes

EMPTY_BIN = np.iinfo(np.uint64).max

_HASH_BITS = 52
_MIN_BITMAP_BITS = 2048


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets of up to 4,096 texts in one sorted array: text index in the high bits, hash in the low bits."""

    count: int
    elements: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> "ShingleSets":
        """Build sets of ASCII-lowercased ``size``-word shingles. A shorter text is one shingle, if it has words."""
        if len(texts) > 1 << (64 - _HASH_BITS):
            raise ValueError("too many texts at once")
        words = Words.of(pc.ascii_lower(texts))
        hashes = words.hashes()
        text_indices = words.owners()
        remaining = words.remaining()
        is_shingle_start = remaining >= size
        shingles = [window_hashes(hashes, size)[is_shingle_start]]
        set_indices = [text_indices[is_shingle_start]]
        for length in range(1, size):
            short_text_indices = np.flatnonzero(words.counts == length)
            word_hashes = hashes[
                (words.offsets[short_text_indices, None] + np.arange(length)).ravel()
            ]
            shingles.append(window_hashes(word_hashes, length)[::length])
            set_indices.append(short_text_indices)
        prefixes = np.concatenate(set_indices).view(np.uint64) << _HASH_BITS
        elements = np.sort(prefixes | np.concatenate(shingles) >> (64 - _HASH_BITS))
        return cls(len(texts), elements[run_starts(elements)])

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each set."""
        return np.bincount(self._split()[0], minlength=self.count)

    def intersection(self, other: "ShingleSets") -> "ShingleSets":
        """Intersect each set with the set at the same index in ``other``."""
        return ShingleSets(
            self.count,
            np.intersect1d(self.elements, other.elements, assume_unique=True),
        )

    def sketches(self, bins: int) -> np.ndarray:
        """Return ``bins`` values per set. Two sets match in a bin with probability equal to their Jaccard similarity.

        In each of the first ``bins`` rounds, every element is hashed to a bin. In each of the next ``bins`` rounds,
        all elements go to one fixed bin, so no bin remains ``EMPTY_BIN`` unless the set is empty. A bin keeps the
        minimum hash from the earliest round that filled it. A set is finished once all its bins are filled, which
        takes one round for a large set. Match counts are at least as concentrated as with independent MinHashes.
        """
        set_indices, hashes = self._split()
        sketches = np.full((self.count, bins), EMPTY_BIN)
        rounds_done = 0
        while len(hashes):
            # Later rounds never overwrite earlier ones, so several rounds can be batched for small sets.
            rounds = np.arange(
                rounds_done,
                min(2 * bins, rounds_done + 1 + rounds_done // 3),
                dtype=np.uint64,
            )[:, None]
            values = mix64(hashes + (rounds + 1) * GOLDEN_RATIO_64)
            bin_indices = np.where(
                rounds < bins, (values & 0xFFFFF) * bins >> 20, rounds - bins
            ).view(np.int64)
            np.minimum.at(
                sketches.ravel(),
                (set_indices * bins + bin_indices).ravel(),
                (rounds << 44 | values >> 20).ravel(),
            )
            is_active = (sketches == EMPTY_BIN).any(axis=1)[set_indices]
            set_indices = set_indices[is_active]
            hashes = hashes[is_active]
            rounds_done = rounds_done + len(rounds)
        return sketches

    def parities(self) -> pa.ListArray:
        """Return a parity bitmap per set, in which each element flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
        A bitmap has at least two bits per element, so it never saturates. Its length is a power of two, so
        XOR-folding it gives the set's bitmap for any smaller power of two.
        """
        set_indices, hashes = self._split()
        num_bits = 1 << np.ceil(
            np.log2(np.maximum(2 * self.sizes(), _MIN_BITMAP_BITS))
        ).astype(np.int64)
        offsets = np.append(0, np.cumsum(num_bits))
        flips = np.bincount(
            offsets[set_indices] + hashes.view(np.int64) % num_bits[set_indices],
            minlength=offsets[-1],
        )
        return pa.ListArray.from_arrays(
            pa.array(offsets // 64, pa.int32()), np.packbits(flips & 1).view(np.int64)
        )

    def _split(self) -> tuple[np.ndarray, np.ndarray]:
        return (self.elements >> _HASH_BITS).view(np.int64), self.elements & (
            (1 << _HASH_BITS) - 1
        )
