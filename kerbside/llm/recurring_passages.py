"""Find the passages in each document that also occur earlier in the corpus.

Shuffling a fingerprint of every window would move several times more data than the corpus itself. Instead:

1. Each window is represented by its *anchor*, the half-window in it with the minimum hash (winnowing: Schleimer,
   Wilkerson and Aiken, 2003). Equal windows have equal anchors, and adjacent windows usually share an anchor.
2. Only the blocks of text around duplicate anchors are extracted, and all their windows are fingerprinted.
3. Each window is linked to an earlier one with the same fingerprint, and consecutive links are merged into passages.

Fingerprints are packed many to a row for the shuffle, and the number of buckets scales with the corpus size.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, octet_length

from kerbside.llm.frames import (
    iter_chunks,
    materialise_and_clean_shuffle,
    get_shuffle_partitions,
)
from kerbside.llm.words import GOLDEN_RATIO_64, Words, run_starts, mix64, window_hashes

BLOCK_WINDOWS = 64
SEGMENT_WORDS = 256 * BLOCK_WINDOWS

_TEXT_BYTES_PER_BUCKET = 4 << 20
_LONG_TEXT_BYTES = 1 << 19
_OCCURRENCES_PER_BATCH = 500_000
_SECOND_MULTIPLIER = 0xD1342543DE82EF95
_PACKED_SCHEMA = "bucket int, records binary"
_OCCURRENCE_DTYPE = np.dtype([("key", "u8"), ("doc_id", "i8"), ("start", "i4")])
_LINK_DTYPE = np.dtype(
    [("doc_id", "i8"), ("start", "i4"), ("origin_id", "i8"), ("origin_start", "i4")]
)

# Occurrences of word sequences, and a second hash of each that selects its bucket. Keys are compared only within
# a bucket, so the hash collision probability per window stays near 1e-13 regardless of corpus size.
Occurrences = tuple[np.ndarray, np.ndarray]


def find_recurring_passages(docs: DataFrame, window: int) -> DataFrame:
    """Return repeated passages as ``doc_id``, ``stretch``, ``passage``, ``origin_id`` and ``origin_start``.

    ``passage`` holds words joined by single spaces and occurs in document ``origin_id`` at word ``origin_start``.
    A document's passages cover all its windows of ``window`` words that also start at an earlier position.
    ``stretch`` is the index of the document segment (``SEGMENT_WORDS`` words each) in which the repeat starts.
    """
    docs = docs.select("doc_id", "text").dropna()
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _TEXT_BYTES_PER_BUCKET,
    )

    anchors = docs.mapInArrow(
        lambda batches: _partition_occurrences(_iter_anchors(batches, window), buckets),
        _PACKED_SCHEMA,
    )
    candidates = _apply_per_bucket(
        anchors,
        lambda bucket: _find_candidate_blocks(bucket, window),
        "doc_id long, block int",
    )
    candidates_by_doc = candidates.groupBy("doc_id").agg(
        collect_set("block").alias("blocks")
    )
    blocks = materialise_and_clean_shuffle(
        docs.join(candidates_by_doc.hint("shuffle_hash"), "doc_id").mapInArrow(
            partial(_extract_blocks, window=window),
            "doc_id long, block int, n_words int, text string",
        )
    )

    windows = blocks.mapInArrow(
        lambda batches: _partition_occurrences(_iter_windows(batches, window), buckets),
        _PACKED_SCHEMA,
    )
    links = _apply_per_bucket(
        windows, lambda bucket: _link_to_earliest(bucket, buckets), _PACKED_SCHEMA
    )
    runs = _apply_per_bucket(
        links,
        _merge_links,
        "doc_id long, stretch int, origin_id long, origin_start int, windows int",
    )
    return _join_passage_text(materialise_and_clean_shuffle(runs), blocks, window)


def _apply_per_bucket(
    packed_df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each bucket. Buckets are assigned round-robin, as hashing a few per task would cause skew."""
    return (
        packed_df.repartitionById(get_shuffle_partitions(packed_df), "bucket")
        .groupBy("bucket")
        .applyInArrow(func, schema)
    )


def _join_passage_text(runs: DataFrame, blocks: DataFrame, window: int) -> DataFrame:
    """Extract each run's passage from its origin. Common passages have an origin per bucket, avoiding hot keys."""
    spans_df = runs.selectExpr(
        "*",
        f"int(origin_start DIV {BLOCK_WINDOWS}) AS block",
        f"windows + {window - 1} AS length",
        f"origin_start % {BLOCK_WINDOWS} + windows + {window - 1} AS stop",
    )
    origins_df = blocks.withColumnRenamed("doc_id", "origin_id")
    passage_expr = (
        "substring_index(substring_index(text, ' ', stop), ' ', -length) AS passage"
    )
    joined_df = spans_df.join(origins_df, ["origin_id", "block"]).where(
        "stop <= n_words"
    )
    return joined_df.selectExpr(
        "doc_id", "stretch", passage_expr, "origin_id", "origin_start"
    )


def _anchor_length(window: int) -> int:
    return (window + 1) // 2


def _sliding_extreme(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the forward rolling minimum or maximum over ``width`` values, truncating windows at the array's end."""
    result = values.copy()
    for step in range(1, width):
        ufunc(result[:-step], values[step:], out=result[:-step])
    return result


def _build_occurrences(
    chunk: pa.RecordBatch,
    words: Words,
    positions: np.ndarray,
    keys: np.ndarray,
    word_offsets: np.ndarray,
) -> np.ndarray:
    text_indices = words.owners()[positions]
    records = np.empty(len(positions), _OCCURRENCE_DTYPE)
    records["key"], records["doc_id"] = (
        keys[positions],
        chunk["doc_id"].to_numpy()[text_indices],
    )
    records["start"] = positions + (word_offsets - words.offsets[:-1])[text_indices]
    return records


def _iter_anchors(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[Occurrences]:
    anchor_size = _anchor_length(window)
    for chunk in _iter_excerpts(batches, window):
        words = Words.of(chunk["text"])
        keys = window_hashes(words.hashes(), anchor_size)
        minima = np.where(
            words.remaining() >= window,
            _sliding_extreme(np.minimum, keys, window - anchor_size + 1),
            0,
        )
        # An anchor is the minimum of some window containing it, so it equals the largest of those windows' minima.
        positions = np.flatnonzero(
            keys
            == _sliding_extreme(np.maximum, minima[::-1], window - anchor_size + 1)[
                ::-1
            ]
        )
        yield _build_occurrences(
            chunk, words, positions, keys, chunk["first_word"].to_numpy()
        ), keys[positions]


def _iter_excerpts(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Like ``iter_chunks``, but split very long texts into overlapping excerpts and add a ``first_word`` offset."""
    for chunk in iter_chunks(batches):
        is_long = pc.greater(pc.binary_length(chunk["text"]), _LONG_TEXT_BYTES)
        short_docs = chunk.filter(pc.invert(is_long))
        yield short_docs.append_column(
            "first_word", pa.array(np.zeros(len(short_docs), np.int64))
        )
        for row in np.flatnonzero(is_long):
            words = Words.of(chunk["text"][row : row + 1])
            for start in range(0, len(words.starts), SEGMENT_WORDS):
                text = words.excerpt(0, start, SEGMENT_WORDS + window - 1)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"][row : row + 1],
                        "text": [text],
                        "first_word": [start],
                    }
                )


def _iter_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[Occurrences]:
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        hashes = words.hashes()
        positions = np.flatnonzero(words.remaining() >= window)
        records = _build_occurrences(
            chunk,
            words,
            positions,
            window_hashes(hashes, window),
            chunk["block"].to_numpy() * BLOCK_WINDOWS,
        )
        yield records, window_hashes(hashes, window, _SECOND_MULTIPLIER)[positions]


def _find_first_occurrences(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each record, the index of its key's earliest occurrence and whether the key has duplicates."""
    order = np.argsort(records["key"])
    is_group_start = run_starts(records["key"][order])
    group_ids = np.cumsum(is_group_start) - 1
    group_starts = np.flatnonzero(is_group_start)
    doc_ids = records["doc_id"][order]
    in_first_document = doc_ids == np.minimum.reduceat(doc_ids, group_starts)[group_ids]
    sort_keys = np.where(
        in_first_document,
        records["start"][order].astype(np.int64) << 32 | order,
        np.iinfo(np.int64).max,
    )
    earliest = np.empty(len(order), np.int64)
    has_duplicates = np.empty(len(order), bool)
    earliest[order] = (np.minimum.reduceat(sort_keys, group_starts) & 0xFFFFFFFF)[
        group_ids
    ]
    has_duplicates[order] = (np.diff(group_starts, append=len(order)) > 1)[group_ids]
    return earliest, has_duplicates


def _partition_occurrences(
    occurrences: Iterable[Occurrences], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Partition occurrences into buckets, salting duplicate keys so that common phrases do not cause skew.

    Within a batch, only a key's earliest occurrence goes to its unsalted bucket. If the key has several occurrences,
    they all go to a bucket salted with that earliest position, which is enough to detect them as duplicates.
    """
    for records, bucket_hashes in _batch_occurrences(occurrences):
        earliest, has_duplicates = _find_first_occurrences(records)
        first_indices = np.flatnonzero(earliest == np.arange(len(records)))
        origins = earliest[has_duplicates]
        salted_hashes = bucket_hashes[origins] + _hash_positions(
            records["doc_id"][origins], records["start"][origins]
        )
        output_records = records.take(
            np.concatenate([first_indices, np.flatnonzero(has_duplicates)])
        )
        yield _pack(
            output_records,
            np.concatenate([bucket_hashes[first_indices], salted_hashes]),
            buckets,
        )


def _batch_occurrences(occurrences: Iterable[Occurrences]) -> Iterator[Occurrences]:
    buffer, count = [], 0
    for chunk in occurrences:
        buffer.append(chunk)
        count += len(chunk[0])
        if count >= _OCCURRENCES_PER_BATCH:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, count = [], 0
    if count:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _hash_positions(doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return mix64(doc_ids.astype(np.uint64) * GOLDEN_RATIO_64 + starts.astype(np.uint64))


def _pack(records: np.ndarray, hashes: np.ndarray, buckets: int) -> pa.RecordBatch:
    bucket = (hashes % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    bucket_starts = np.flatnonzero(run_starts(bucket[order]))
    offsets = (np.append(bucket_starts, len(order)) * records.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(records.take(order).view(np.uint8)),
    ]
    packed = pa.Array.from_buffers(pa.binary(), len(bucket_starts), buffers)
    return pa.record_batch(
        {"bucket": bucket[order[bucket_starts]].astype(np.int32), "records": packed}
    )


def _unpack(bucket: pa.Table, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(bucket["records"].to_pylist()), kind)


def _distinct(**columns: np.ndarray) -> pa.Table:
    return pa.table(columns).group_by(list(columns), use_threads=False).aggregate([])


def _find_candidate_blocks(bucket: pa.Table, window: int) -> pa.Table:
    """Return the blocks in which a window containing a duplicate anchor starts."""
    anchors = _unpack(bucket, _OCCURRENCE_DTYPE)
    anchors = anchors[_find_first_occurrences(anchors)[1]]
    max_lookback = window - _anchor_length(window)
    lookbacks = np.array(
        [*range(0, max_lookback, BLOCK_WINDOWS), max_lookback], np.int32
    )
    blocks = np.maximum(anchors["start"][:, None] - lookbacks, 0) // BLOCK_WINDOWS
    return _distinct(
        doc_id=np.repeat(anchors["doc_id"], len(lookbacks)), block=blocks.ravel()
    )


def _extract_blocks(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "block": pa.int32(),
            "n_words": pa.int32(),
            "text": pa.string(),
        }
    )
    for chunk in iter_chunks(batches):
        unique_blocks, words = {}, Words.of(chunk["text"])
        rows = zip(
            chunk["doc_id"].to_pylist(),
            words.counts.tolist(),
            chunk["blocks"].to_pylist(),
        )
        for row, (doc_id, word_count, blocks) in enumerate(rows):
            for block in sorted(blocks):
                if block * BLOCK_WINDOWS + window <= word_count:
                    block_words = words.excerpt(
                        row, block * BLOCK_WINDOWS, BLOCK_WINDOWS + window - 1
                    ).split()
                    unique_blocks[
                        doc_id, block, len(block_words), b" ".join(block_words)
                    ] = None
        if unique_blocks:
            yield pa.record_batch(list(zip(*unique_blocks)), schema)


def _link_to_earliest(bucket: pa.Table, buckets: int) -> pa.Table:
    windows = _unpack(bucket, _OCCURRENCE_DTYPE)
    origins = windows.take(_find_first_occurrences(windows)[0])
    is_duplicate = (windows["doc_id"] != origins["doc_id"]) | (
        windows["start"] != origins["start"]
    )
    links = np.empty(is_duplicate.sum(), _LINK_DTYPE)
    links["doc_id"], links["start"] = (
        windows["doc_id"][is_duplicate],
        windows["start"][is_duplicate],
    )
    links["origin_id"], links["origin_start"] = (
        origins["doc_id"][is_duplicate],
        origins["start"][is_duplicate],
    )
    # Adjacent links must share a bucket to be merged, but a very long document can be spread over several buckets.
    range_ids = links["start"] // (64 * BLOCK_WINDOWS)
    return pa.table(_pack(links, _hash_positions(links["doc_id"], range_ids), buckets))


def _merge_links(bucket: pa.Table) -> pa.Table:
    """Merge links that are consecutive both in the document and within a single block of the origin."""
    links = _unpack(bucket, _LINK_DTYPE)
    links = links.take(np.lexsort((links["start"], links["doc_id"])))
    doc_id, start, origin_id, origin_start = (links[name] for name in _LINK_DTYPE.names)
    indices = np.arange(len(links))
    run_offsets = np.flatnonzero(
        run_starts(
            doc_id,
            origin_id,
            start - indices,
            origin_start - indices,
            origin_start // BLOCK_WINDOWS,
        )
    )
    run_lengths = np.diff(run_offsets, append=len(links)).astype(np.int32)
    segment_keys = {
        "doc_id": doc_id[run_offsets],
        "stretch": start[run_offsets] // SEGMENT_WORDS,
    }
    return _distinct(
        **segment_keys,
        origin_id=origin_id[run_offsets],
        origin_start=origin_start[run_offsets],
        windows=run_lengths,
    )
