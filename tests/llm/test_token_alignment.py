"""Tests for token alignment against a byte-level reference that tokenizes whole texts. All texts are synthetic."""

from base64 import b64decode
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kerbside.llm import queries
from kerbside.llm.encoders import Encoder, resolve_tokenizer_path
from kerbside.llm.galloping import Alignment, galloping_search
from kerbside.llm.token_alignment import (
    LIST_COLUMNS,
    SIZE_COLUMNS,
    align_tokens,
    count_links,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    doc,
    frame,
    collect_in_order,
    edge_case_documents,
    select_columns,
    generate_edge_case_texts,
)

ALIGNMENT_COLUMNS = "a_ids b_ids a_cuts b_cuts a_linked b_linked n_a n_b n_groups n_links n_best count_sum"


@pytest.fixture(scope="module")
def pair() -> list[Encoder]:
    return [
        Encoder.load(resolve_tokenizer_path(name))
        for name in queries.ALIGNED_TOKENIZERS
    ]


@cache
def libraries() -> tuple[Tokenizer, dict[int, bytes], SentencePieceProcessor]:
    a_tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    a_tokenizer.encode_special_tokens = True
    ranks = map(
        bytes.split,
        resolve_tokenizer_path("byte_bpe_50k.tiktoken").read_bytes().splitlines(),
    )
    a_bytes = {int(rank): b64decode(token) for token, rank in ranks}
    return (
        a_tokenizer,
        a_bytes,
        SentencePieceProcessor(
            model_file=str(resolve_tokenizer_path("piece_bpe_32k.model"))
        ),
    )


def reference_alignment(
    a_lengths: list[int], b_lengths: list[int]
) -> dict[str, list[int]]:
    """Compute shared boundaries and token links by mapping each byte to its token in both tokenizations."""
    byte_to_token = [
        [token for token, size in enumerate(side) for _ in range(size)]
        for side in (a_lengths, b_lengths)
    ]
    links = sorted(set(zip(*byte_to_token)))
    shared_boundaries = sorted(set(accumulate(a_lengths)) & set(accumulate(b_lengths)))
    a_cuts, b_cuts = (
        [side[end - 1] + 1 for end in shared_boundaries] for side in byte_to_token
    )
    return {
        "a_cuts": a_cuts,
        "b_cuts": b_cuts,
        "a_linked": [a for a, _ in links],
        "b_linked": [b for _, b in links],
    }


def build_reference_row(text: str | None) -> dict:
    a_tokenizer, a_bytes, b_tokenizer = libraries()
    a_ids, b_ids = a_tokenizer.encode(
        f" {text}", add_special_tokens=False
    ).ids, b_tokenizer.encode(text or "")
    a_tokens = [a_bytes[token_id] for token_id in a_ids]
    b_tokens = [
        (
            bytes.fromhex(piece[3:5])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, map(b_tokenizer.id_to_piece, b_ids))
    ]
    if not (text and b"".join(a_tokens) == b"".join(b_tokens) == f" {text}".encode()):
        a_ids = b_ids = a_tokens = b_tokens = []
    row = {"a_ids": a_ids, "b_ids": b_ids} | reference_alignment(
        list(map(len, a_tokens)), list(map(len, b_tokens))
    )
    side_groups = [
        [
            ",".join(map(str, row[f"{side}_ids"][start:end]))
            for start, end in pairwise([0, *row[f"{side}_cuts"]])
        ]
        for side in "ab"
    ]
    groups = ";".join(map("|".join, zip(*side_groups)))
    pairs = [(a_ids[i], b_ids[j]) for i, j in zip(row["a_linked"], row["b_linked"])]
    row |= {
        "n_a": len(a_ids),
        "n_b": len(b_ids),
        "n_groups": len(side_groups[0]),
        "n_links": len(pairs),
    }
    return row | {
        "pairs": pairs,
        "groups": groups,
        "digest": groups and sha256(groups.encode()).hexdigest(),
    }


def compute_reference_counts(
    rows: list[dict],
) -> dict[tuple[int, int], tuple[int, bool]]:
    counts = Counter(ids for row in rows for ids in row["pairs"])
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return {ids: (count, count == max_counts[ids[1]]) for ids, count in counts.items()}


def score_rows(rows: list[dict], counts: dict) -> list[dict]:
    link_stats = [[counts.get(ids, (0, False)) for ids in row["pairs"]] for row in rows]
    scores = [
        {
            "count_sum": sum(n for n, _ in links),
            "n_best": sum(is_best for _, is_best in links),
        }
        for links in link_stats
    ]
    return [row | score for row, score in zip(rows, scores)]


def test_galloping_search_finds_lower_bounds_in_logarithmic_reads():
    class ReadCountingArray(np.ndarray):
        reads = 0

        def __getitem__(self, index):
            ReadCountingArray.reads += len(index)
            return self.view(np.ndarray)[index]

    values = np.cumsum(np.random.default_rng(0).integers(1, 4, 1_000_000))
    start = np.arange(0, 990_000, 990)
    keys = values[start + 1000] - start % 2
    indices = galloping_search(
        values.view(ReadCountingArray), keys, start, np.full(len(keys), len(values) - 1)
    )
    assert indices.tolist() == np.searchsorted(values, keys).tolist()
    assert ReadCountingArray.reads <= 21 * len(keys)


@st.composite
def two_splits(draw) -> list[list[int]]:
    total = draw(st.integers(0, 300))
    boundaries = st.just(set(range(total))) | st.sets(st.integers(0, total))
    return [np.diff(sorted({0, total} | draw(boundaries))).tolist() for _ in "ab"]


@settings(max_examples=150, deadline=None)
@given(st.lists(two_splits(), max_size=5))
def test_alignment_of_arbitrary_splits_matches_reference(split_pairs):
    token_lengths = [[splits[side] for splits in split_pairs] for side in (0, 1)]
    alignment = Alignment.of(
        *[pa.array(side, pa.list_(pa.int64())) for side in token_lengths]
    )
    actual = [
        alignment.a_last + 1,
        alignment.b_last + 1,
        alignment.a_linked,
        alignment.b_linked,
    ]
    assert [indices.tolist() for indices in actual] == list(
        reference_alignment(*[sum(side, []) for side in token_lengths]).values()
    )


@pytest.fixture(scope="module")
def odd(spark, pair):
    rows = edge_case_documents() + [
        doc(doc_id, text) for doc_id, text in enumerate(generate_edge_case_texts(1500))
    ]
    docs_df = frame(spark, rows).withColumns(
        {name: lit("given") for name in ("A_ids", "n_best", "links")}
    )
    return (
        docs_df,
        count_links(docs_df, *pair),
        [build_reference_row(row["text"]) for row in rows],
    )


def test_link_counts_match_reference(odd):
    _, counts_df, rows = odd
    assert_same_rows(
        counts_df,
        [(*ids, *stats) for ids, stats in compute_reference_counts(rows).items()],
    )


@pytest.mark.parametrize("broadcast_pairs", [1_000_000, 100, 0])
def test_edge_cases_match_reference_at_any_broadcast_limit(
    pair, odd, broadcast_pairs, no_broadcast
):
    docs_df, counts_df, rows = odd
    actual = collect_in_order(
        align_tokens(
            docs_df,
            *pair,
            [*SIZE_COLUMNS, *LIST_COLUMNS, "groups"],
            counts_df,
            broadcast_pairs,
        )
    )
    assert select_columns(actual, f"{ALIGNMENT_COLUMNS} groups") == select_columns(
        score_rows(rows, compute_reference_counts(rows)), f"{ALIGNMENT_COLUMNS} groups"
    )
    assert {row["links"] for row in actual} == {"given"}
    assert 50 < sum(1 for row in actual if row["text"] and not row["a_ids"]) < 750


@pytest.mark.parametrize("broadcast_pairs", [1_000_000, 1])
def test_scores_with_link_counts_from_another_corpus(spark, pair, broadcast_pairs):
    corpus_text = "the unbelievable the"
    new_text = "the unheard-of"
    counts_df = count_links(frame(spark, [doc(1, corpus_text)]), *pair)
    actual = collect_in_order(
        align_tokens(
            frame(spark, [doc(2, new_text)]),
            *pair,
            counts=counts_df,
            broadcast_pairs=broadcast_pairs,
        )
    )
    assert select_columns(actual, ALIGNMENT_COLUMNS) == select_columns(
        score_rows(
            [build_reference_row(new_text)],
            compute_reference_counts([build_reference_row(corpus_text)]),
        ),
        ALIGNMENT_COLUMNS,
    )


def test_empty_input_and_invalid_utf8(spark, pair):
    empty_df = frame(spark, [])
    assert (
        collect_in_order(
            align_tokens(empty_df, *pair, counts=count_links(empty_df, *pair))
        )
        == []
    )
    invalid_utf8_df = align_tokens(
        spark.sql("SELECT string(X'6F6B20FF78') AS text"), *pair
    )
    assert_same_rows(invalid_utf8_df.select("a_cuts", "n_b"), [([], 0)])


def test_query_matches_reference(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = [
        build_reference_row(row["text"]) | row
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]
    expected = select_columns(
        score_rows(rows, compute_reference_counts(rows)),
        "doc_id n_a n_b n_groups n_links n_best count_sum digest",
    )
    assert_same_rows(queries.token_alignment(spark, data_dir), expected)
