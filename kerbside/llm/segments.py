"""Split texts at boundaries that no token can span, so that repeated words are tokenised only once."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm.frames import chunk_slices

# Each ``SegmentCache`` call scans the whole cache, so pass about this much text per call to amortise the cost.
CHUNK_BYTES = 3 << 20

_SPACE = 0x20
_MEMO_BYTES = 10 << 20
_STEP_BYTES = 8 << 20


@dataclass(frozen=True)
class Segments:
    """Text ``i`` is the concatenation of ``values[offsets[i]:offsets[i + 1]]``. Null or empty text has no segments."""

    values: pa.LargeBinaryArray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Segments":
        """Split before each space that does not end its text and follows a character that cannot be whitespace."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        text_offsets = np.frombuffer(
            texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
        )
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
            text_offsets[0] : text_offsets[-1]
        ]
        text_offsets = text_offsets - text_offsets[0]

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] > _SPACE)
        # In UTF-8, non-ASCII whitespace is two bytes starting with C2 or three bytes starting with E1 to E3.
        is_boundary[2:-1] &= data[:-2] != 0xC2
        is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        values = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        return cls(values, np.searchsorted(boundaries, text_offsets))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-segment integer or boolean values for each text."""
        return np.diff(np.concatenate([[0], np.cumsum(values)])[self.offsets])


def may_end_in_space(segments: pa.Array) -> np.ndarray:
    """Return whether each segment may end in whitespace, in which case ``Segments.of`` would not split after it."""
    suffix_pattern = r"(?s)(?:[\x00-\x20]|\xC2.|[\xE1-\xE3]..)\z"
    return pc.match_substring_regex(segments, suffix_pattern).to_numpy(
        zero_copy_only=False
    )


def as_strings(segments: pa.Array) -> list[str]:
    """Decode segments to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [
        segment.decode(errors="replace")
        for segment in segments.to_numpy(zero_copy_only=False)
    ]


class SegmentCache:
    """Memoises a function that returns one value per segment, caching results for a few megabytes of segments."""

    def __init__(self, function: Callable[[pa.Array], pa.Array]):
        self._function = function
        self._segments = pa.array([], pa.large_binary())
        self._answers = function(self._segments)

    def __call__(self, segments: pa.Array) -> pa.Array:
        num_cached = len(self._segments)
        # Dictionary encoding orders values by first occurrence, so cached segments keep their indices.
        encoded = pa.concat_arrays([self._segments, segments]).dictionary_encode()
        misses = encoded.dictionary[num_cached:]
        results = pa.concat_arrays(
            [
                self._answers,
                *[
                    self._function(misses[chunk])
                    for chunk in chunk_slices(misses, _STEP_BYTES)
                ],
            ]
        )

        num_retained = len(results)
        # Frequent segments tend to appear early, so evict the newer half of the cache.
        while encoded.dictionary[:num_retained].nbytes > _MEMO_BYTES:
            num_retained //= 2
        self._segments, self._answers = (
            encoded.dictionary[:num_retained],
            results[:num_retained],
        )
        return results.take(encoded.indices[num_cached:])
