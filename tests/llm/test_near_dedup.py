"""Tests for similarity sketch properties, and for near-duplicate clustering against an all-pairs reference."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm import near_dedup, queries
from kerbside.llm.near_dedup import SimilarityConfig, group_near_duplicates
from kerbside.llm.shingle_sets import EMPTY_BIN, ShingleSets
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    doc,
    frame,
    collect_in_order,
    edge_case_documents,
    select_columns,
    prose,
    run_sql,
    text_of,
    split_words,
)


def sketches(*word_lists: list[str], bins: int = 128) -> np.ndarray:
    return ShingleSets.of(
        pa.array([text_of(words) for words in word_lists]), 1
    ).sketches(bins)


def test_sketch_fills_every_bin_and_union_is_elementwise_minimum():
    a, b = prose(1, 3), prose(2, 900)
    singleton, sketch_a, sketch_b, sketch_union, empty = sketches(
        ["one"], a, b, a + b, []
    )
    assert (
        EMPTY_BIN not in [*singleton, *sketch_a, *sketch_b]
        and (empty == EMPTY_BIN).all()
    )
    assert (np.minimum(sketch_a, sketch_b) == sketch_union).all() and (
        sketches(a)[0] == sketch_a
    ).all()


@pytest.mark.parametrize("size", [1, 20, 400])
def test_jaccard_estimate_is_unbiased_and_as_precise_as_independent_hashes(size):
    estimates = []
    for trial in range(150):
        words = [f"{trial}-{i}" for i in range(3 * size)]
        left, right = sketches(words[: 2 * size], words[size:])
        estimates.append((left == right).mean())
    assert np.mean(estimates) == pytest.approx(1 / 3, abs=0.012)
    assert np.std(estimates) < 1.15 * (1 / 3 * 2 / 3 / 128) ** 0.5


def brute_force_clusters(
    rows: list[dict], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    texts = [split_words(row["text"], lower=True) for row in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in texts
    ]
    clusters = [{index} for index in range(len(rows))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * (overlap := len(a & b)) >= threshold_percent * (
            len(a) + len(b) - overlap
        ):
            for index in (merged := clusters[i] | clusters[j]):
                clusters[index] = merged
    min_ids = [
        min({rows[index]["doc_id"] for index in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (len(shingles), min_id, row["doc_id"] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def test_clusters_match_brute_force(spark, monkeypatch, configure, no_broadcast):
    monkeypatch.setattr("kerbside.llm.near_dedup.TILE_SIDE", 8)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    rng = Random(0)
    base_words = prose(1, 120)
    chain_words = prose(2, 400)
    threshold_words = prose(3, 22)

    def make_edited_text(n_edits: int) -> str:
        positions = rng.sample(range(0, 120, 10), n_edits)
        return text_of(
            [
                f"edit{i}" if i in positions else word
                for i, word in enumerate(base_words)
            ]
        )

    rows = [
        *[doc(i, make_edited_text(rng.randint(2, 5))) for i in range(120)],
        *[
            doc(200 + step, text_of(chain_words[5 * step : 5 * step + 100]))
            for step in range(40)
        ],
        *[doc(300 + i, text_of(prose(4, 80), prose(i, 1))) for i in range(70)],
        *[doc(400 + i, text_of(prose(5, 30))) for i in range(60)],
        doc(500, text_of(threshold_words)),
        doc(501, text_of(threshold_words[:19])),
        doc(502, text_of(threshold_words[4:])),
        doc(503, "SOLO"),
        doc(504, "two  words"),
        doc(505, "Two\nwords"),
        doc(506, "É"),
        doc(507, "é"),
        doc(None, "solo"),
        *[
            doc(doc_id, "at the ends of the range")
            for doc_id in (-(2**63), -1, 2**63 - 1)
        ],
        doc(2**63 - 1, "last"),
        *edge_case_documents(),
    ]
    results = collect_in_order(
        group_near_duplicates(frame(spark, rows), SimilarityConfig(3, 85))
    )
    assert select_columns(
        results, "n_shingles component_id kept"
    ) == brute_force_clusters(rows, 3, 85)
    components = {row["doc_id"]: row["component_id"] for row in results}
    assert [components[doc_id] for doc_id in (239, 369, 501, 502, 505, 507)] == [
        200,
        300,
        500,
        502,
        504,
        507,
    ]


def test_long_similar_texts_avoid_all_pairs_verification(spark, monkeypatch):
    pair_counts = []
    original_verify = near_dedup._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    def replace_words(seed: int, n_edits: int, words: list[str]) -> list[str]:
        positions = set(Random(seed).sample(range(len(words)), n_edits))
        return [
            f"edit{seed}-{i}" if i in positions else word
            for i, word in enumerate(words)
        ]

    # Lengths straddle 8,192 shingles, where the bitmap size doubles. Pairwise similarity is about 0.75.
    texts = [replace_words(i, 210, prose(1, 8150 + i)) for i in range(100)]
    texts += [
        replace_words(100 + i, 150, texts[i]) + prose(i, 80) for i in range(0, 40, 8)
    ]
    rows = [doc(i, text_of(words)) for i, words in enumerate(texts)]
    monkeypatch.setattr(near_dedup, "_verified", verify_spy)
    results = collect_in_order(
        group_near_duplicates(frame(spark, rows), SimilarityConfig(3, 85))
    )
    assert select_columns(
        results, "n_shingles component_id kept"
    ) == brute_force_clusters(rows, 3, 85)
    assert (
        sum(not row["kept"] for row in results) == 5
        and pair_counts[1] <= 5
        and pair_counts[0] < 10 * len(rows)
    )


def test_handles_empty_corpus(spark):
    assert collect_in_order(group_near_duplicates(frame(spark, []))) == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.near_dedup(spark, sample_dir),
        run_sql(queries.NEAR_DEDUP_SQL, sample_dir),
    )
