"""Vectorised word splitting and hashing with NumPy, avoiding a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Word delimiters: a word is a run of any other characters.
WHITE_SPACE = r"\x20\x09-\x0D"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER_A = 0xBF58476D1CE4E5B9
_MIX_MULTIPLIER_B = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_A
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_B
    return values ^ (values >> 31)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand each group ``i`` to ``counts[i]`` elements and return their group indices and within-group positions."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def window_hashes(
    hashes: np.ndarray, window_size: int, multiplier: int = GOLDEN_RATIO_64
) -> np.ndarray:
    """Hash the n-gram of ``window_size`` words starting at each word. Invalid where it runs past the end of a text."""
    padded = np.concatenate([hashes, np.zeros(window_size, np.uint64)])
    combined = hashes.copy()
    for offset in range(1, window_size):
        combined *= multiplier
        combined += padded[offset : offset + len(hashes)]
    return mix64(combined)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    ``data`` holds the UTF-8 bytes of text ``i`` at ``text_starts[i]``, followed by a space. Its word indices run from
    ``offsets[i]`` to ``offsets[i + 1]`` (exclusive), and word ``j`` is ``data[starts[j]:ends[j]]``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_word_byte: np.ndarray | None = None) -> "Words":
        """Split on whitespace, or on bytes where the ``is_word_byte`` lookup table is false. Nulls have no words."""
        empty, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))
        padded = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, space
        )
        text_starts = np.frombuffer(padded.buffers()[1], np.int64, len(texts) + 1)
        data = np.frombuffer(padded.buffers()[2], np.uint8, text_starts[-1])
        in_word = (
            (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
            if is_word_byte is None
            else is_word_byte.take(data)
        )
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, text_starts, np.searchsorted(starts, text_starts), starts, ends
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))

    def excerpt(self, text_index: int, start_word: int, max_words: int) -> bytes:
        """Return the original bytes of up to ``max_words`` words of a text from ``start_word``, which must exist."""
        start = self.offsets[text_index] + start_word
        return self.data[
            self.starts[start] : self.ends[
                min(start + max_words, self.offsets[text_index + 1]) - 1
            ]
        ].tobytes()

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(np.concatenate([[0], np.cumsum(values)])[self.offsets])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, read in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunk(start: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            return (
                mix64(
                    uint64_view[start]
                    & _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")
                )
                + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64
            )

        lengths = self.ends - self.starts
        hashes = hash_chunk(self.starts, lengths)
        long_word_indices = np.flatnonzero(lengths > 8)
        group_indices, chunk_indices = expand_counts(
            (lengths[long_word_indices] - 1) // 8
        )
        word_indices = long_word_indices[group_indices]
        byte_offsets = 8 * (chunk_indices + 1)
        np.add.at(
            hashes,
            word_indices,
            mix64(
                hash_chunk(
                    self.starts[word_indices] + byte_offsets,
                    lengths[word_indices] - byte_offsets,
                )
            ),
        )
        return mix64(hashes)
