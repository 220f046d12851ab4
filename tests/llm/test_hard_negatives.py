"""Tests that hard negative mining and hyperplane tree search match brute force. All vectors are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from kerbside.llm.hard_negatives import MiningConfig, mine_hard_negatives
from kerbside.llm.hyperplane_tree import HyperplaneTree
from tests.comparing import assert_same_rows
from tests.llm.corpus import frame

EMBEDDING = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)

VECTOR_DISTRIBUTIONS = {
    "even": lambda rng: rng.integers(-200, 200, (3000, 24)),
    "flat": lambda rng: rng.integers(-1000, 1000, (3000, 2)),
    "tied": lambda rng: rng.integers(-1, 2, (3000, 4)),
    "copies": lambda rng: rng.integers(-50, 50, (40, 8))[rng.geometric(0.4, 3000) % 40],
    "zeros": lambda rng: np.zeros((3000, 3), np.int64),
    "equidistant": lambda rng: 9 * np.eye(400, dtype=np.int64),
    "uneven": lambda rng: rng.integers(-9, 9, (3000, 5))
    * 10 ** rng.integers(0, 6, (3000, 1)),
    "huge": lambda rng: 2**29 + rng.integers(-3, 3, (3000, 3)),
}


def reference_triples(
    rows: list[dict], anchor_stride: int, config: MiningConfig
) -> list[tuple]:
    valid = {}
    for row in rows:
        if None not in row.values() and all(
            x is not None and math.isfinite(x) for x in row["embedding"]
        ):
            vector = [math.floor(config.scale * x) for x in row["embedding"]]
            if sum(x * x for x in vector) < 2**62:
                valid.setdefault(row["vec_id"], []).append((str(row["label"]), vector))
    valid, triples = {vec_id: min(versions) for vec_id, versions in valid.items()}, []
    for anchor, (label, vector) in valid.items():
        if anchor % anchor_stride:
            continue
        scores = {
            other: sum(x * y for x, y in zip(vector, valid[other][1]))
            for other in valid
            if other != anchor
        }
        ranked = sorted(scores, key=lambda other: (-scores[other], other))
        for positive in [other for other in ranked if valid[other][0] == label][
            : config.positives
        ]:
            low, high = (
                config.min_percent * scores[positive],
                config.max_percent * scores[positive],
            )
            negatives = [
                other
                for other in ranked
                if valid[other][0] != label and low <= 100 * scores[other] <= high
            ]
            for rank, negative in enumerate(negatives[: config.negatives], 1):
                triples.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return triples


def embedding_row(
    vec_id: int | None, embedding: list | None, label: int | None
) -> dict:
    return {"vec_id": vec_id, "embedding": embedding, "label": label}


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_tree_search_matches_linear_scan(shape):
    rng = np.random.default_rng(1)
    vectors = VECTOR_DISTRIBUTIONS[shape](rng)
    queries = vectors[:60]
    scores = queries @ vectors.T
    # Range bounds fall exactly on actual scores, and every tenth range is empty or a single value.
    min_scores, max_scores = np.sort(
        np.take_along_axis(scores, rng.integers(0, len(vectors), (60, 2)), axis=1)
    ).T
    min_scores[::10] = max_scores[::10] + [0, 1] * 3
    tree = HyperplaneTree(vectors, degree=5, leaf_rows=16)
    results = tree.search(
        queries, min_scores, max_scores, 7, lambda query, row: (query + row) % 3 > 0
    )

    expected = []
    for query, query_scores in enumerate(scores.tolist()):
        in_range = [
            row
            for row, score in enumerate(query_scores)
            if min_scores[query] <= score <= max_scores[query]
        ]
        eligible = [row for row in in_range if (query + row) % 3]
        expected += [
            (query, row, query_scores[row])
            for row in sorted(eligible, key=lambda i: -query_scores[i])[:7]
        ]
    assert list(zip(*[column.tolist() for column in results])) == expected


@pytest.mark.parametrize(("low", "high"), [(-1.1, 1.1), (0.3, 0.9), (-0.95, -0.9)])
def test_prunes_most_subtrees_for_low_intrinsic_dimension(low, high):
    rng = np.random.default_rng(2)
    directions = (
        rng.normal(size=(40_000, 3)) @ np.linalg.qr(rng.normal(size=(32, 3)))[0].T
    )
    vectors = (
        1000 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    ).astype(np.int64)
    scan_counts = []

    def is_eligible(query: np.ndarray, row: np.ndarray) -> np.ndarray:
        scan_counts.append(query.size * row.size)
        return query != row

    score_bounds = [np.full(100, int(cosine * 1000**2)) for cosine in (low, high)]
    query, _, _ = HyperplaneTree(vectors, leaf_rows=32).search(
        vectors[:100], *score_bounds, 10, is_eligible
    )
    assert len(query) == 1000
    assert sum(scan_counts) < 0.2 * 100 * len(vectors)


@pytest.mark.parametrize(
    "mining",
    [MiningConfig(scale=4), MiningConfig(2, 3, 0, 100, scale=4, task_components=3000)],
)
def test_handles_edge_case_rows_with_skewed_vectors_and_labels(
    spark, mining, no_broadcast
):
    rng = np.random.default_rng(3)
    rows = [
        embedding_row(n, rng.normal(size=4).tolist(), int(rng.geometric(0.5)))
        for n in range(-20, 300)
    ]
    rows += [embedding_row(n, [0.5, 0.25, -0.5, 1.0], n % 3) for n in range(300, 460)]
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan],
        [1.0, math.inf],
        [-math.inf],
        [1e300],
        [2.0**29],
    ]
    rows += [
        embedding_row(500 + 10 * n, vector, 1)
        for n, vector in enumerate(invalid_vectors)
    ]
    rows += [
        embedding_row(600, [1.0] * 4, None),
        embedding_row(None, [1.0] * 4, 1),
        embedding_row(None, None, None),
        embedding_row(610, [], 1),
    ]
    rows += [
        embedding_row(620, [0.0] * 4, 2),
        embedding_row(630, [2.0], 1),
        embedding_row(640, [0.3] * 9, 2),
        embedding_row(650, [2.0**28, 1.0], 1),
    ]
    rows += [
        embedding_row(660, [1.0] * 4, 77),
        embedding_row(670, [1.0] * 4, 88),
        embedding_row(671, [-1.0] * 4, 88),
    ]
    rows += [rows[20], rows[20], rows[21], embedding_row(10, [1.0, 1.0, 0.0, 0.0], 0)]
    embeddings = frame(spark, rows, EMBEDDING).withColumns(
        {name: lit(1) for name in ("vector", "score", "cell")}
    )

    expected = reference_triples(rows, 10, mining)
    assert len(expected) > 250
    assert_same_rows(
        mine_hard_negatives(embeddings, col("vec_id") % 10 == 0, mining), expected
    )


def test_matches_reference_on_sample_embeddings(spark, sample_dir):
    path = f"{sample_dir}/embeddings.parquet"
    triples_df = mine_hard_negatives(spark.read.parquet(path), col("vec_id") % 25 == 0)
    assert_same_rows(
        triples_df,
        reference_triples(pq.read_table(path).to_pylist(), 25, MiningConfig()),
    )
    assert triples_df.dtypes[2] == ("rank", "int")


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [embedding_row(1, [1.0], 1), embedding_row(2, [1.0], 1)],
        [embedding_row(0, [1.0], 1)],
    ],
)
def test_returns_empty_result_without_anchors_or_candidates(spark, rows):
    triples_df = mine_hard_negatives(frame(spark, rows, EMBEDDING), col("vec_id") == 0)
    assert triples_df.count() == 0 and len(triples_df.columns) == 6


def test_rejects_invalid_config():
    for kwargs in ({"negatives": 0}, {"min_percent": 95}, {"max_percent": 101}):
        with pytest.raises(ValueError):
            MiningConfig(**kwargs)
