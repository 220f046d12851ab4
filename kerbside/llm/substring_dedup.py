"""Remove passages that occur earlier in the corpus, using Aho-Corasick automata.

A single automaton of all recurring passages would not fit on one machine, and scanning every document with every
shard of it would be quadratic. The automaton is therefore sharded by document: each shard holds the passages
confirmed for a small chunk of documents, and every document is scanned once, with its chunk's shard. A long document
is split into overlapping segments, each with its own shard.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, struct

from kerbside.llm.frames import (
    stash_columns,
    once,
    restore_columns,
    materialise_and_clean_shuffle,
    struct_array,
    chunked_arrow_udf,
)
from kerbside.llm.recurring_passages import (
    BLOCK_WINDOWS,
    SEGMENT_WORDS,
    find_recurring_passages,
)
from kerbside.llm.words import Words

_SHARD_TEXT_BYTES = 128 << 10
_MAX_UNHASHED_WORD_BYTES = 63
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"

Span = tuple[int, int]


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` consecutive words that also starts at an earlier position.

    Words are compared without normalisation, positions are ordered by ``doc_id`` and then word index, and duplicates
    are detected on the original input. Whitespace between the remaining words is preserved. Adds ``n_words``,
    ``n_removed`` and ``removed``, the ranges of removed word indices (zero-based, end exclusive).

    A null text stays null and has no words. A row with a null ``doc_id`` is left unchanged and does not affect
    other rows. Rows with the same ``doc_id`` share their positions, so a duplicate row does not count as a
    repeated passage.

    Texts are never truncated, empty input gives empty output, and added columns overwrite any of the same name.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    input_df = stash_columns(docs, doc_id="long", text="string")
    passages = find_recurring_passages(input_df, window).groupBy("doc_id")
    passage_struct = struct("stretch", "passage", "origin_id", "origin_start")
    passages_by_doc = materialise_and_clean_shuffle(
        passages.agg(collect_set(passage_struct).alias("passages"))
    )
    dedup_udf = chunked_arrow_udf(
        partial(_remove_passages_by_shard, window), _RESULT_SCHEMA, _SHARD_TEXT_BYTES
    )
    deduped_df = input_df.join(passages_by_doc, "doc_id", "left").withColumn(
        "cut", once(dedup_udf("text", "doc_id", "passages"))
    )
    return restore_columns(
        deduped_df,
        docs,
        **{name: f"cut.{name}" for name in ("text", "n_words", "n_removed", "removed")},
    )


def _remove_passages_by_shard(
    window: int, texts: pa.Array, doc_ids: pa.Array, passages: pa.ListArray
) -> pa.StructArray:
    words = Words.of(texts)
    ids = doc_ids.to_pylist()
    passages = passages.flatten()
    segment_ids = passages.field("stretch").to_numpy()
    removed_spans = [[] for _ in ids]
    for segment_id in np.unique(segment_ids).tolist():
        automaton = _compile(passages.filter(segment_ids == segment_id))
        first = segment_id * SEGMENT_WORDS
        for row in np.flatnonzero(
            (words.counts > first) & np.asarray(doc_ids.is_valid())
        ):
            excerpt = words.excerpt(row, first, SEGMENT_WORDS + BLOCK_WINDOWS + window)
            for span in _find_duplicate_spans(automaton, ids[row], excerpt, first):
                _merge_span(removed_spans[row], *span)

    output_texts = texts.cast(pa.large_binary()).to_pylist()
    for row, (text, spans) in enumerate(zip(output_texts, removed_spans)):
        if spans:
            starts = (
                words.starts[words.offsets[row] : words.offsets[row + 1]]
                - words.text_starts[row]
            )
            bounds = [
                starts[word] if word < len(starts) else len(text)
                for span in spans
                for word in span
            ]
            output_texts[row] = b"".join(
                text[start:end]
                for start, end in zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
            )
    return struct_array(
        text=pa.array(output_texts, pa.string()),
        n_words=words.counts,
        n_removed=pa.array(
            [sum(end - start for start, end in spans) for spans in removed_spans],
            pa.int64(),
        ),
        removed=pa.array(removed_spans, _SPANS_TYPE),
    )


def _encode_words(text: bytes) -> str:
    """Delimit words with single spaces and decode as Latin-1. Long words are hashed to keep the trie shallow."""
    words = text.split()
    if max(map(len, words), default=0) > _MAX_UNHASHED_WORD_BYTES:
        words = [
            (
                sha256(word).hexdigest().encode()
                if len(word) > _MAX_UNHASHED_WORD_BYTES
                else word
            )
            for word in words
        ]
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _compile(passages: pa.StructArray) -> ahocorasick.Automaton:
    """Build an automaton that maps each passage to its earliest known position and its word count."""
    _, texts, origin_ids, origin_starts = passages.flatten()
    automaton = ahocorasick.Automaton()
    entries = set(
        zip(
            zip(origin_ids.to_pylist(), origin_starts.to_pylist()),
            texts.cast(pa.large_binary()).to_pylist(),
        )
    )
    for origin, text in sorted(entries, reverse=True):
        automaton.add_word(_encode_words(text), (origin, text.count(b" ") + 1))
    automaton.make_automaton()
    return automaton


def _find_duplicate_spans(
    automaton: ahocorasick.Automaton, doc_id: int, excerpt: bytes, first: int
) -> Iterator[Span]:
    """Yield the word spans of matches that occur after their origin. ``excerpt`` starts at word index ``first``."""
    encoded = _encode_words(excerpt)
    end = first
    prev_position = 0
    for position, (origin, length) in automaton.iter(encoded):
        end += encoded.count(" ", prev_position, position)
        prev_position = position
        if origin < (doc_id, end - length):
            yield end - length, end


def _merge_span(spans: list[Span], start: int, end: int) -> None:
    """Insert a span into sorted, disjoint ``spans`` in place, merging it with any overlapping or adjacent spans."""
    low = bisect_left(spans, start, key=itemgetter(1))
    high = bisect_right(spans, end, key=itemgetter(0))
    if low < high:
        start = min(start, spans[low][0])
        end = max(end, spans[high - 1][1])
    spans[low:high] = [(start, end)]
