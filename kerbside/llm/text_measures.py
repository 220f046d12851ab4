"""Word, character and line metrics used by the quality rules and the quality ranker."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from kerbside.llm.frames import struct_array, chunked_arrow_udf
from kerbside.llm.words import GOLDEN_RATIO_64, Words, window_hashes

_REPEAT_WINDOW = 3
_LEAD_BYTES = bytes(range(0xC0, 0x100))

# UTF-8 leading bytes for each character class. All non-ASCII characters count as letters.
_CHARACTER_CLASSES = {
    "word_chars": bytes(range(0x80)).translate(None, string.whitespace.encode())
    + _LEAD_BYTES,
    "n_symbols": b"#*$%&|<>",
    "n_letters": string.ascii_letters.encode() + _LEAD_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".,;:",
    "n_exclamations": b"!?",
}
TEXT_METRICS = [
    "n_words",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echoes",
    "n_short_words",
]


def text_metrics(text: Column | str) -> Column:
    """Return a struct column of the ``TEXT_METRICS`` for ``text``. All metrics are 0 for null text.

    In addition to the word count and character class counts, the metrics are:

    - ``n_lines``: non-blank lines, and ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in three-word windows that occur more than once, including the first occurrence;
    - ``n_echoes``: words equal to the next word, and ``n_short_words``: words of at most three bytes.
    """

    def compute_chunk_metrics(texts: pa.Array) -> pa.StructArray:
        return struct_array(**compute_text_metrics(texts))

    return chunked_arrow_udf(
        compute_chunk_metrics, ", ".join(f"{name} long" for name in TEXT_METRICS)
    )(text)


def compute_text_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``TEXT_METRICS`` for each text."""
    words = Words.of(texts)
    hashes = words.hashes()
    remaining = words.remaining()
    bin_indices = (
        np.repeat(np.arange(len(texts)) * 256, np.diff(words.text_starts)) + words.data
    )
    byte_counts = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)
    lines_by_text = [
        [line for line in (text or b"").split(b"\n") if line.strip()]
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return {
        "n_words": words.counts,
        **{
            name: byte_counts[:, list(class_bytes)].sum(axis=1)
            for name, class_bytes in _CHARACTER_CLASSES.items()
        },
        "n_lines": np.array([len(lines) for lines in lines_by_text], np.int64),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_by_text], np.int64
        ),
        "n_repeat_words": words.total(
            _in_repeated_window(hashes, words.owners(), remaining)
        ),
        "n_echoes": words.total((hashes == np.roll(hashes, -1)) & (remaining > 1)),
        "n_short_words": words.total(words.ends - words.starts <= 3),
    }


def _in_repeated_window(
    hashes: np.ndarray, text_indices: np.ndarray, remaining: np.ndarray
) -> np.ndarray:
    starts = np.flatnonzero(remaining >= _REPEAT_WINDOW)
    keys = (
        window_hashes(hashes, _REPEAT_WINDOW)
        + text_indices.view(np.uint64) * GOLDEN_RATIO_64
    )[starts]
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_covered = np.zeros(len(hashes), bool)
    is_covered[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return is_covered
