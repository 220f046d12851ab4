"""Align the tokens of two tokenizers, A and B, by byte span, for cross-tokenizer model distillation.

Token boundaries shared by both tokenizers split a text into *groups*. A *link* is a pair of tokens whose byte spans
overlap. Link counts over a corpus give the best-matching A id for each B id:

    a, b = Encoder.load(path_a), Encoder.load(path_b)
    aligned = align_tokens(docs, a, b, counts=count_links(docs, a, b))

Tokens never cross ``Segments`` boundaries, so each task tokenises and aligns every distinct segment once and merges
the results per text. Only the id pair counts are shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, length

from kerbside.llm.encoders import Encoder
from kerbside.llm.frames import (
    stash_columns,
    iter_chunks,
    restore_columns,
    row_key,
    materialise_and_clean_shuffle,
    struct_array,
    transform_columns,
    select_and_cast,
)
from kerbside.llm.galloping import Alignment
from kerbside.llm.segments import CHUNK_BYTES, SegmentCache, Segments

SIZE_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
LIST_COLUMNS = ["a_ids", "b_ids", "a_cuts", "b_cuts", "a_linked", "b_linked"]
# Maximum number of id pairs to broadcast, most frequent first. Each pair takes 17 bytes.
MAX_BROADCAST_PAIRS = 2_000_000

_SCORE_COLUMNS = ["n_best", "count_sum"]
# A link's id pair is packed as a_id * 2 ** 32 + b_id. Rare pairs are those that were not broadcast.
_PAIR_COLUMNS = ["pairs", "rare_pairs"]
_OUTPUT_TYPES = {"groups": "string"} | {
    name: data_type
    for data_type, names in {
        "long": SIZE_COLUMNS + _SCORE_COLUMNS,
        "array<int>": LIST_COLUMNS,
        "array<long>": _PAIR_COLUMNS,
    }.items()
    for name in names
}
_MAX_BUFFERED_PAIRS = 1_000_000


def align_tokens(
    docs: DataFrame,
    a: Encoder,
    b: Encoder,
    output_columns: Sequence[str] = (*SIZE_COLUMNS, *LIST_COLUMNS),
    counts: DataFrame | None = None,
    broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Tokenise each ``text`` with both encoders (leading space added, no special tokens) and add ``output_columns``.

    - ``a_ids``, ``b_ids``: the token ids. Positions in these lists are zero-based.
    - ``a_cuts``, ``b_cuts``: the exclusive end position of each group.
    - ``a_linked``, ``b_linked``: the positions of the two tokens in each link.
    - ``n_a``, ``n_b``, ``n_groups``, ``n_links``: the token, group and link counts.
    - ``groups``: the ids in each group, formatted as ``a1,a2|b1;a3|b2,b3``.

    Passing link ``counts`` from any corpus also adds ``count_sum``, the total count of the links' id pairs, and
    ``n_best``, the number of links whose pair is marked ``best``. Up to ``broadcast_pairs`` of the most frequent pairs
    are broadcast. The rest are looked up with a join, where they are too rare to cause skew. The join gives the same
    result, but requires ``doc_id``, scans the texts again and shuffles them.

    A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip it exactly. Texts are never
    truncated. Duplicate rows are kept and empty input gives empty output. Other columns pass through, unless an
    output column of the same name replaces them.
    """
    df, frequent_pairs, fits_in_broadcast = (
        stash_columns(docs, text="string"),
        None,
        True,
    )
    output_exprs = {name: name for name in output_columns}
    if counts is not None:
        pair_counts = counts.selectExpr(
            "shiftleft(bigint(a_id), 32) + b_id AS pair", "best", "links"
        )
        fits_in_broadcast = pair_counts.count() <= broadcast_pairs
        frequent_pairs = _broadcast_pair_counts(
            pair_counts
            if fits_in_broadcast
            else _select_frequent_pairs(pair_counts, broadcast_pairs)
        )
        output_exprs |= {
            name: name if fits_in_broadcast else f"{name} + coalesce(rare_{name}, 0)"
            for name in _SCORE_COLUMNS
        }
    if not fits_in_broadcast:
        df = stash_columns(docs, doc_id="long", text="string").withColumn(
            "row", row_key()
        )
        rare_pairs = _with_alignment_columns(
            df.select("row", "text"), _TextAligner(a, b, ["rare_pairs"], frequent_pairs)
        )
        df = df.join(_score_rare_pairs(rare_pairs, pair_counts), "row", "left")
    return restore_columns(
        _with_alignment_columns(
            df, _TextAligner(a, b, list(output_exprs), frequent_pairs)
        ),
        docs,
        **output_exprs,
    )


def count_links(docs: DataFrame, a: Encoder, b: Encoder) -> DataFrame:
    """Return a materialised count of ``links`` per ``a_id`` and ``b_id`` over all rows, including duplicates.

    A pair is marked ``best`` if it has the most links for its B id. All tied pairs are marked.
    """
    aligner = _TextAligner(a, b, ["pairs"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_counts = []
        for chunk in iter_chunks(batches, piece_bytes=CHUNK_BYTES):
            (pairs,) = aligner(chunk["text"])
            buffered_counts.append(pc.value_counts(pairs.flatten()))
            if sum(map(len, buffered_counts)) > _MAX_BUFFERED_PAIRS:
                yield from _sum_link_counts(buffered_counts)
                buffered_counts = []
        yield from _sum_link_counts(buffered_counts)

    partial_counts = select_and_cast(docs, text="string").mapInArrow(
        count_partition, "pair long, links long"
    )
    counts = partial_counts.groupBy("pair").agg(F.sum("links").alias("links"))
    pairs = counts.selectExpr(
        "int(shiftright(pair, 32)) AS a_id", f"int(pair % {2**32}) AS b_id", "links"
    )
    # Each window partition has at most one row per A id.
    return materialise_and_clean_shuffle(
        pairs.withColumn(
            "best", col("links") == F.max("links").over(Window.partitionBy("b_id"))
        )
    )


class _TextAligner:
    """Computes ``output_columns`` for an array of texts. Score columns require ``frequent_pairs``."""

    def __init__(
        self,
        a: Encoder,
        b: Encoder,
        output_columns: list[str],
        frequent_pairs: Broadcast | None = None,
    ):
        self._a = a
        self._b = b
        self.findings = output_columns
        self._frequent = frequent_pairs
        self._memo = None

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        self._memo = self._memo or SegmentCache(self._align_segments)
        empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
        segments = Segments.of(pc.binary_join_element_wise(empty, texts, space))
        segment_outputs = self._memo(segments.values)

        segment_counts = np.diff(segments.offsets)
        is_empty = pc.binary_length(texts).fill_null(0).to_numpy() == 0
        is_valid = ~is_empty & (
            segments.total(segment_outputs.field("n_a").to_numpy() == 0) == 0
        )
        if not is_valid.all():
            segment_outputs, segment_counts = (
                segment_outputs.filter(np.repeat(is_valid, segment_counts)),
                segment_counts * is_valid,
            )
        return [
            _merge_segment_outputs(segment_outputs, name, segment_counts)
            for name in self.findings
        ]

    def _align_segments(self, segments: pa.Array) -> pa.StructArray:
        """Align each segment independently. A segment that either tokenizer fails to round-trip has no tokens."""
        encodings = [encoder.encode(segments) for encoder in (self._a, self._b)]
        valid_indices = pa.array(
            np.arange(len(segments)),
            mask=np.minimum(*map(_list_lengths, encodings)) == 0,
        )
        a_ids, b_ids = (ids.take(valid_indices).fill_null([]) for ids in encodings)
        (a, n_a), (b, n_b) = (
            (ids.flatten().to_numpy(), _list_lengths(ids)) for ids in (a_ids, b_ids)
        )
        alignment = Alignment.of(
            _build_list_array(n_a, self._a.lengths[a]),
            _build_list_array(n_b, self._b.lengths[b]),
        )

        a_cuts = _to_segment_positions(alignment.a_last, n_a, first=1)
        b_cuts = _to_segment_positions(alignment.b_last, n_b, first=1)
        a_linked = _to_segment_positions(alignment.a_linked, n_a)
        b_linked = _to_segment_positions(alignment.b_linked, n_b)
        n_groups = _list_lengths(a_cuts)
        n_links = _list_lengths(a_linked)
        pairs = a[alignment.a_linked].astype(np.int64) << 32 | b[alignment.b_linked]
        outputs = dict(
            zip(SIZE_COLUMNS, [n_a, n_b, n_groups, n_links]),
            pairs=_build_list_array(n_links, pairs),
        )
        outputs |= zip(LIST_COLUMNS, [a_ids, b_ids, a_cuts, b_cuts, a_linked, b_linked])
        if "groups" in self.findings:
            groups = pc.binary_join_element_wise(
                _format_group_ids(a, alignment.a_last),
                _format_group_ids(b, alignment.b_last),
                "|",
            )
            outputs["groups"] = pc.binary_join(_build_list_array(n_groups, groups), ";")
        if self._frequent:
            pair_index, *metrics = self._frequent.value
            positions = pair_index.get_indexer(pairs)
            outputs |= {
                name: _sum_by_segment(n_links, metric[positions])
                for name, metric in zip(_SCORE_COLUMNS, metrics)
            }
            outputs["rare_pairs"] = _build_list_array(
                _sum_by_segment(n_links, positions < 0), pairs[positions < 0]
            )
        return struct_array(
            **{name: outputs[name] for name in ["n_a", "n_b", *self.findings]}
        )


def _merge_segment_outputs(
    segment_outputs: pa.StructArray, name: str, segment_counts: np.ndarray
) -> pa.Array:
    """Merge the per-segment values of column ``name`` into one value per text, given each text's segment count."""
    values = segment_outputs.field(name)
    if name == "groups":
        return pc.binary_join(_build_list_array(segment_counts, values), ";")
    if _OUTPUT_TYPES[name] == "long":
        return pa.array(_sum_by_segment(segment_counts, values.to_numpy()))
    elements = values.flatten().to_numpy()
    if name.endswith(("_cuts", "_linked")):
        token_offsets = _sizes_to_offsets(
            segment_outputs.field(f"n_{name[0]}").to_numpy()
        )
        offsets_in_text = token_offsets[:-1] - np.repeat(
            token_offsets[_sizes_to_offsets(segment_counts)[:-1]], segment_counts
        )
        elements = elements + np.repeat(
            offsets_in_text.astype(np.int32), _list_lengths(values)
        )
    return _build_list_array(
        _sum_by_segment(segment_counts, _list_lengths(values)), elements
    )


def _with_alignment_columns(df: DataFrame, aligner: _TextAligner) -> DataFrame:
    return transform_columns(
        df,
        aligner,
        ["text"],
        {name: _OUTPUT_TYPES[name] for name in aligner.findings},
        CHUNK_BYTES,
    )


def _broadcast_pair_counts(pair_counts: DataFrame) -> Broadcast:
    pairs, *metrics = (column.to_numpy() for column in pair_counts.toArrow().columns)
    # Append a zero sentinel so that missing pairs, whose index is -1, score zero.
    return pair_counts.sparkSession.sparkContext.broadcast(
        (pd.Index(pairs), *[np.append(metric, False) for metric in metrics])
    )


def _select_frequent_pairs(pair_counts: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent pairs, bucketing counts by bit length to avoid sorting the pairs."""
    bit_length = length(F.bin("links"))
    histogram = sorted(pair_counts.groupBy(bit_length).count().collect(), reverse=True)
    exceeds_limit = np.cumsum([size for _, size in histogram]) > limit
    return pair_counts.where(bit_length > histogram[exceeds_limit.argmax()][0])


def _score_rare_pairs(rare_pairs: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """Compute the contribution of ``rare_pairs`` to the scores of each ``row``."""
    lookup_keys = (
        rare_pairs.where("size(rare_pairs) > 0")
        .distinct()
        .select("row", explode("rare_pairs").alias("pair"))
    )
    aggregations = [
        expr("count_if(best) AS rare_n_best"),
        expr("sum(links) AS rare_count_sum"),
    ]
    return materialise_and_clean_shuffle(
        lookup_keys.join(pair_counts.hint("merge"), "pair")
        .groupBy("row")
        .agg(*aggregations)
    )


def _sum_link_counts(partial_counts: list[pa.StructArray]) -> list[pa.RecordBatch]:
    if not partial_counts:
        return []
    table = pa.Table.from_struct_array(pa.concat_arrays(partial_counts))
    totals = table.group_by("values", use_threads=False).aggregate([("counts", "sum")])
    return pa.table(
        {"pair": totals["values"], "links": totals["counts_sum"]}
    ).to_batches()


def _format_group_ids(ids: np.ndarray, last_indices: np.ndarray) -> pa.Array:
    """Format one tokenizer's ids as a comma-separated string per group."""
    return pc.binary_join(
        _build_list_array(
            np.diff(last_indices, prepend=-1), pa.array(ids).cast(pa.string())
        ),
        ",",
    )


def _to_segment_positions(
    token_indices: np.ndarray, sizes: np.ndarray, first: int = 0
) -> pa.ListArray:
    """Convert sorted token indices to positions within segments of the given ``sizes``, numbered from ``first``."""
    offsets = _sizes_to_offsets(sizes)
    counts = np.diff(np.searchsorted(token_indices, offsets))
    return _build_list_array(
        counts,
        (token_indices - np.repeat(offsets[:-1] - first, counts)).astype(np.int32),
    )


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def _sum_by_segment(sizes: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.diff(_sizes_to_offsets(values)[_sizes_to_offsets(sizes)])


def _build_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(_sizes_to_offsets(sizes), pa.int32()), values
    )
