"""Tests that resampling follows the Poisson distribution and source mixes meet their target proportions."""

import math
from collections import Counter
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from kerbside.llm import queries
from kerbside.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    doc,
    frame,
    collect_in_order,
    edge_case_documents,
    select_columns,
    run_sql,
)


def quantile(probability: float, mean: float) -> int:
    pmf = (
        math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        for count in range(10_000)
    )
    return mean and next(
        count for count, cdf in enumerate(accumulate(pmf)) if cdf >= probability
    )


def test_poisson_quantile_matches_reference(spark):
    cases = list(
        product([1e-9, 0.1, 0.37, 0.5, 0.99, 1 - 1e-7], [0.0, 0.01, 1.0, 3.7, 2500.0])
    )
    cases_df = spark.createDataFrame(cases, "p double, mean double")
    result_df = cases_df.select("*", poisson_quantile(col("p"), col("mean")))
    assert_same_rows(result_df, [(*case, int(quantile(*case))) for case in cases])


def test_computes_temperature_sampling_rates(spark):
    docs = frame(
        spark,
        [
            doc(1, "x" * 900),
            doc(2, "é" * 100, source=None),
            doc(3, None, source="void"),
        ],
    )
    expected = [
        ("web", 900, 0.75, 1500 / 900),
        (None, 100, 0.25, 5.0),
        ("void", 0, 0.0, 0.0),
    ]
    assert_same_rows(compute_sampling_rates(docs, temperature=2, epochs=2), expected)


def test_mix_matches_target_weights_and_is_shuffled(spark):
    sizes = {"big": 3000, None: 500, "tiny": 3, "unwanted": 497}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    docs = frame(
        spark, [doc(i, "same text", source=source) for i, source in enumerate(sources)]
    )
    weights = {"big": 2, None: 1, "tiny": 1, "absent": 5}
    mixed = mix_sources(docs, weights, epochs=2).toArrow().to_pylist()

    assert Counter(row["source"] for row in mixed) == pytest.approx(
        {"big": 4000, None: 2000, "tiny": 2000}, rel=0.07
    )
    prefix_counts = Counter(row["source"] for row in mixed[:800])
    assert prefix_counts == pytest.approx(
        {"big": 400, None: 200, "tiny": 200}, rel=0.25
    )
    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert sum(doc_id not in copy_counts for doc_id in range(3000)) == pytest.approx(
        3000 * math.exp(-4 / 3), rel=0.1
    )
    assert all(
        row["copy"] < row["n_copies"] == copy_counts[row["doc_id"]] for row in mixed
    )

    repartitioned_mix = (
        mix_sources(docs.repartition(7), weights, epochs=2).toArrow().to_pylist()
    )
    assert select_columns(repartitioned_mix, "doc_id copy") == select_columns(
        mixed, "doc_id copy"
    )
    assert (
        Counter(
            row.doc_id for row in mix_sources(docs, weights, epochs=2, seed=1).collect()
        )
        != copy_counts
    )


def test_samples_edge_case_rows(spark):
    rows = edge_case_documents()
    mixed_df = mix_sources(frame(spark, rows), temperature=1, epochs=8)
    copy_counts = Counter(row["place"] for row in collect_in_order(mixed_df))
    assert (
        set(copy_counts) == set(range(len(rows))) and copy_counts[7] == copy_counts[8]
    )


def test_handles_empty_corpus_and_rejects_negative_weights(spark):
    assert collect_in_order(mix_sources(frame(spark, []))) == []
    with pytest.raises(ValueError):
        mix_sources(frame(spark, []), {"web": -1})


def test_query_matches_reference_sampling(spark, sample_dir):
    rows = run_sql("FROM documents", sample_dir).to_pylist()
    sizes = Counter()
    expected = []
    for row in rows:
        sizes[row["source"]] += len(row["text"])
    for row in rows:
        rate = (
            sizes.total()
            / math.sqrt(sizes[row["source"]])
            / sum(map(math.sqrt, sizes.values()))
        )
        # Spark's xxhash64 hashes values in sequence, seeding each with the previous hash. The initial seed is 42.
        row_hash = 42
        for value in (
            bytes(4),
            row["doc_id"].to_bytes(8, "little", signed=True),
            row["text"].encode(),
        ):
            row_hash = xxh64_intdigest(value, row_hash)
        expected += [
            (row["doc_id"], copy)
            for copy in range(quantile(((row_hash >> 12) + 0.5) / 2**52, rate))
        ]
    assert_same_rows(
        queries.source_mixing(spark, sample_dir).select("doc_id", "copy"), expected
    )
