"""Search texts for a bounded number of benchmark items within a single task.

For each item size, a sliding window of that many words scans every text. Windows whose SimHash is close to an item's
are verified using the exact weighted Jaccard similarity of their shingles. A prefilter skips fingerprinting windows
that overlap too little with same-size items to pass verification, which saves work without changing the results.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm.frames import struct_array
from kerbside.llm.simhash import HammingIndex, hamming_radius, window_fingerprints
from kerbside.llm.words import Words, expand_counts, run_starts, window_hashes

WEIGHT_SCALE = 100

_WORD_BYTES = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# Latin-1 symbols, general punctuation and CJK punctuation.
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_MAX_WORD_WEIGHT = 8
_PRESENCE_BITS = 21
_WINDOW_WORDS_PER_BATCH = 100_000
# About one in this many unrelated fingerprints falls within the default Hamming radius.
_CHANCE_MATCH_THRESHOLD = 30


@dataclass(frozen=True)
class ContaminationCriteria:
    """Matching criteria for detecting benchmark contamination.

    A window matches an item of the same size if the weighted Jaccard similarity of their shingles is at least
    ``min_similarity``. Shingles are IDF-weighted, so phrases repeated across a benchmark contribute little. Only
    windows whose 64-bit SimHash is within Hamming distance ``radius`` of the item's are verified. The default radius
    achieves the target ``recall`` at the similarity threshold, and higher recall above it. ``blocks`` only affects
    the index layout.
    """

    shingle_words: int = 3
    min_similarity: float = 0.5
    radius: int | None = None
    blocks: int | None = None
    recall: float = 0.97

    def __post_init__(self):
        if self.shingle_words < 1 or not (
            0 < self.min_similarity <= 1 and 0 < self.recall <= 1
        ):
            raise ValueError(f"out of range: {self}")

    def index(self, fingerprints: np.ndarray, sizes: np.ndarray) -> HammingIndex:
        """Build the Hamming index used to look up candidate items for each window."""
        radius = (
            hamming_radius(self.min_similarity, self.recall)
            if self.radius is None
            else self.radius
        )
        return HammingIndex.of(
            fingerprints, sizes, radius, self.blocks or max(radius // 3 + 1, 6)
        )


class ShingleFrequencies(NamedTuple):
    """Document frequencies of shingles across a whole benchmark.

    ``items`` is the total item count and ``holders[i]`` is the number of items containing ``shingles[i]``.
    Unlisted shingles have a frequency of 1.
    """

    items: int
    shingles: np.ndarray
    holders: np.ndarray


class ShingledTexts:
    """Texts tokenised into words, ignoring case and punctuation, with the shingle that starts at each word."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
        self.words = Words.of(
            pc.replace_substring_regex(casefolded, _UNICODE_PUNCTUATION, " "),
            _WORD_BYTES,
        )
        self.hashes = self.words.hashes()
        self.shingles = window_hashes(self.hashes, shingle_words)
        self.has_shingle = self.words.remaining() >= shingle_words

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.offsets, word_idx, "right") - 1

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        weights = np.minimum(
            self.words.ends - self.words.starts, _MAX_WORD_WEIGHT
        ).astype(np.int8)
        return window_fingerprints(self.hashes, weights, starts, ends)


class ItemIndex:
    """A search index over benchmark items. Indexed shingles get integer IDs; unknown shingles map to -1."""

    def __init__(
        self,
        items: pa.Table,
        criteria: ContaminationCriteria,
        frequencies: ShingleFrequencies | None = None,
    ):
        """Index ``items``. For a benchmark subset, ``frequencies`` must cover its shingles and the searched texts'."""
        shingled = ShingledTexts(items["text"].combine_chunks(), criteria.shingle_words)
        self.test = criteria
        self.item_ids = items["item_id"].combine_chunks()
        self.offsets = shingled.words.offsets
        sizes = shingled.words.counts
        fingerprints = shingled.fingerprints(self.offsets[:-1], self.offsets[1:])
        self.near = criteria.index(fingerprints, sizes)
        self.items_of_size = np.bincount(sizes)

        self.shingles = np.unique(shingled.shingles[shingled.has_shingle])
        if frequencies:
            self.shingles = np.union1d(self.shingles, frequencies.shingles)
        self.present = np.zeros(1 << _PRESENCE_BITS, bool)
        self.present[self.shingles >> (64 - _PRESENCE_BITS)] = True
        self.numbers = self._number(shingled)
        shingle_ids = self.numbers[shingled.has_shingle]
        item_idx = shingled.words.owners()[shingled.has_shingle]

        # IDF weights. The last entry is for unknown shingles, which are weighted like the rarest ones.
        doc_freqs = np.bincount(
            np.unique(shingle_ids << 32 | item_idx) >> 32,
            minlength=len(self.shingles) + 1,
        ).clip(1)
        if frequencies:
            doc_freqs[np.searchsorted(self.shingles, frequencies.shingles)] = (
                frequencies.holders
            )
        self.weights = np.rint(
            WEIGHT_SCALE
            * np.log1p((frequencies.items if frequencies else len(sizes)) / doc_freqs)
        )
        self.totals = np.bincount(item_idx, self.weights[shingle_ids], len(sizes))
        self.lightest = np.full(sizes.max(initial=0) + 1, np.inf)
        np.minimum.at(self.lightest, sizes, self.totals)
        self.sized_numbers, self.sizes_with = np.divmod(
            np.unique(shingle_ids << 32 | sizes[item_idx]), 1 << 32
        )

    def search(self, texts: pa.Array) -> tuple[np.ndarray, pa.StructArray]:
        """Return the text index and best match for each contaminated (text, item) pair."""
        shingled = ShingledTexts(texts, self.test.shingle_words)
        shingle_ids = self._number(shingled)
        windows = self._promising_windows(shingled, shingle_ids)
        costs = windows[0] * (
            1 + self.items_of_size[windows[0]] // _CHANCE_MATCH_THRESHOLD
        )
        batch_starts = (
            np.flatnonzero(np.diff(np.cumsum(costs) // _WINDOW_WORDS_PER_BATCH)) + 1
        )
        results = [
            self._leaks(shingled, shingle_ids, *batch)
            for batch in np.split(windows, batch_starts, axis=1)
        ]
        similarity, item_idx, starts, ends = map(np.concatenate, zip(*results))

        text_idx = shingled.text_of(starts)
        order = np.lexsort((starts, -similarity, item_idx, text_idx))
        best = order[run_starts(text_idx[order], item_idx[order])]
        matches = struct_array(
            similarity=similarity[best],
            item_id=self.item_ids.take(item_idx[best]),
            first_word=starts[best] - shingled.words.offsets[text_idx[best]],
            n_words=(ends - starts)[best],
        )
        return text_idx[best], matches

    def _number(self, shingled: ShingledTexts) -> np.ndarray:
        shingle_ids = np.full(len(shingled.shingles), -1)
        buckets = (shingled.shingles >> (64 - _PRESENCE_BITS)).view(np.int64)
        candidates = np.flatnonzero(self.present.take(buckets) & shingled.has_shingle)
        candidate_ids = np.searchsorted(
            self.shingles[:-1], shingled.shingles[candidates]
        )
        shingle_ids[candidates] = np.where(
            self.shingles[candidate_ids] == shingled.shingles[candidates],
            candidate_ids,
            -1,
        )
        return shingle_ids

    def _promising_windows(
        self, shingled: ShingledTexts, shingle_ids: np.ndarray
    ) -> np.ndarray:
        """Return the stacked sizes, starts and ends of windows with enough weighted overlap with same-size items."""
        known = np.flatnonzero(shingle_ids >= 0)
        posting_starts = np.searchsorted(self.sized_numbers, shingle_ids[known])
        known_idx, offsets = expand_counts(
            np.searchsorted(self.sized_numbers, shingle_ids[known], "right")
            - posting_starts
        )
        hits = np.sort(
            self.sizes_with[posting_starts[known_idx] + offsets] << 32
            | known[known_idx]
        )
        sizes, positions = np.divmod(hits, 1 << 32)
        max_offsets = sizes - self.test.shingle_words
        prefix_sums = np.concatenate(
            [[0], np.cumsum(self.weights[shingle_ids[positions]])]
        )

        # For a hit to be a window's first, the window must start after the previous hit in the same text. It must
        # also start late enough to include the hit at which the cumulative weight reaches the threshold.
        min_weights = np.floor(self.test.min_similarity * self.lightest[sizes]).clip(1)
        threshold_hits = np.append(hits, np.iinfo(np.int64).max)[
            np.searchsorted(prefix_sums, prefix_sums[:-1] + min_weights) - 1
        ]
        hit_text_idx = shingled.text_of(positions)
        min_starts = np.maximum(
            threshold_hits - max_offsets,
            np.where(run_starts(sizes, hit_text_idx), 0, np.roll(hits, 1) + 1),
        )
        hit_idx, lookback = expand_counts((hits - min_starts + 1).clip(0))
        text_idx = hit_text_idx[hit_idx]
        starts = positions[hit_idx] - lookback
        bounds = shingled.words.offsets[text_idx], shingled.words.offsets[text_idx + 1]
        return np.stack(
            [
                sizes[hit_idx],
                starts.clip(*bounds),
                (starts + sizes[hit_idx]).clip(*bounds),
            ]
        )

    def _leaks(
        self,
        shingled: ShingledTexts,
        shingle_ids: np.ndarray,
        sizes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the similarity, item index, start and end of each SimHash candidate that passes verification."""
        window_idx, item_idx = self.near.search(
            shingled.fingerprints(starts, ends), sizes
        )
        starts = starts[window_idx]
        ends = ends[window_idx]
        window_keys, window_weights = self._bags(shingle_ids, starts, ends)
        item_keys, item_weights = self._bags(
            self.numbers, self.offsets[item_idx], self.offsets[item_idx + 1]
        )
        shared_keys, left, right = np.intersect1d(
            window_keys, item_keys, assume_unique=True, return_indices=True
        )
        overlap = np.bincount(
            shared_keys >> 32,
            np.minimum(window_weights[left], item_weights[right]),
            len(item_idx),
        )
        similarity = overlap / (
            np.bincount(window_keys >> 32, window_weights, len(item_idx))
            + self.totals[item_idx]
            - overlap
        )
        is_match = similarity >= self.test.min_similarity
        return (
            similarity[is_match],
            item_idx[is_match],
            starts[is_match],
            ends[is_match],
        )

    def _bags(
        self, shingle_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct packed (range index, shingle) keys of the word ranges, and each key's total weight."""
        range_idx, offsets = expand_counts(ends - starts - self.test.shingle_words + 1)
        keys, counts = np.unique(
            range_idx << 32 | shingle_ids[starts[range_idx] + offsets] + 1,
            return_counts=True,
        )
        return keys, counts * self.weights[(keys & 0xFFFFFFFF) - 1]


def group_by_text(
    n_texts: int, text_idx: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group ``values`` by text index, returning one list for each of the ``n_texts`` texts."""
    order = np.argsort(text_idx, kind="stable")
    offsets = np.searchsorted(text_idx[order], np.arange(n_texts + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.take(order))
