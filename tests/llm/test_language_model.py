"""Tests for the language model's gradient, normalisation, token counts and held-out performance."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm import queries
from kerbside.llm.language_model import (
    VocabularySizes,
    Tokens,
    _assign_shards,
    _explode_rare_tokens,
    train_language_model,
)
from kerbside.llm.log_bilinear import LogBilinear, trigrams
from kerbside.scale.grouped import MAX_GROUP_ROWS_SETTING
from tests.llm.corpus import (
    doc,
    frame,
    collect_in_order,
    edge_case_documents,
    select_columns,
    prose,
    text_of,
    split_words,
)

SYMBOLS = 5


@pytest.fixture
def network() -> LogBilinear:
    untrained = LogBilinear.untrained(np.arange(1, SYMBOLS + 1) / 15)
    return LogBilinear(
        untrained.unigram,
        np.random.default_rng(0).normal(0, 0.3, len(untrained.parameters)),
    )


def test_trigram_contexts_do_not_cross_document_boundaries():
    assert trigrams(np.array([3, 4, 0, 2, 0])).tolist() == [
        [0, 0, 3],
        [0, 3, 4],
        [3, 4, 0],
        [0, 0, 2],
        [0, 2, 0],
    ]


def test_probabilities_sum_to_one_in_every_context(network):
    all_trigrams = np.array(list(np.ndindex(SYMBOLS, SYMBOLS, SYMBOLS)))
    probabilities = np.exp(
        network.log_probabilities(all_trigrams, network.log_normalisers())
    )
    assert probabilities.reshape(-1, SYMBOLS).sum(axis=1) == pytest.approx(1, abs=1e-6)


def test_gradient_matches_finite_differences_of_nce_objective(network):
    rng = np.random.default_rng(1)
    groups = rng.integers(0, SYMBOLS, (2, 4, 3))
    noise = rng.integers(0, SYMBOLS, (2, 3))

    def objective(parameters: np.ndarray) -> float:
        def odds(context: np.ndarray, symbol: int) -> float:
            perturbed = LogBilinear(network.unigram, parameters)
            logits = perturbed.log_probabilities(
                np.array([[*context, symbol]]), np.zeros((SYMBOLS, SYMBOLS))
            )
            return math.exp(logits[0]) / (3 * network.unigram[symbol])

        return -sum(
            math.log1p(1 / odds(row[:2], row[2]))
            + sum(math.log1p(odds(row[:2], symbol)) for symbol in samples)
            for group, samples in zip(groups, noise)
            for row in group
        )

    for step in rng.normal(0, 1e-6, (5, len(network.parameters))):
        central_difference = (
            objective(network.parameters + step) - objective(network.parameters - step)
        ) / 2
        assert network.gradient(groups, noise) @ step == pytest.approx(
            central_difference, rel=1e-4
        )


def test_counts_are_exact_for_common_rare_and_unseen_words(spark):
    train_rows = [
        doc(i, "One two three four five " * 40) for i in range(200)
    ] + edge_case_documents()
    held_out = [
        doc(300, "one two three four five " * 4),
        doc(301, "five four three two one " * 4),
        doc(302, "unheard"),
    ]
    model = train_language_model(
        frame(spark, train_rows), syncs=2, max_common_words=20_000
    )
    rows = held_out + edge_case_documents()
    results = collect_in_order(model.score(frame(spark, rows)))

    def tokenize(row: dict) -> list[str]:
        return [*split_words(row["text"], lower=True), " end"]

    counts = Counter(token for row in train_rows for token in tokenize(row))
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert 1000 < len(model.common.tokens) < len(counts) - 1000
    expected_counts = [
        (len(tokens), sum(token in counts for token in tokens))
        for tokens in map(tokenize, rows)
    ]
    assert select_columns(results, "n_tokens n_known") == expected_counts
    smoothed_total = counts.total() + len(counts) + 1
    unigram_scores = [
        sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokenize(row))
        for row in rows
    ]
    assert [row["base_score"] for row in results] == pytest.approx(
        unigram_scores, rel=1e-10
    )
    assert all(-math.inf < row["score"] < 0 for row in results)
    assert results[0]["perplexity"] < results[1]["perplexity"] / 2

    words = [word for word in counts if word != " end"]
    symbols = model.common.look_up(
        Tokens.of(pa.array([" ".join(words)]), VocabularySizes())
    )[1][:-1]
    residuals = model.shares - np.bincount(
        symbols, [counts[word] + 1 for word in words], len(model.shares)
    )
    assert set(residuals[1 : VocabularySizes.words]) == {0} and set(
        residuals[VocabularySizes.words :]
    ) == {1}


def test_scores_are_independent_of_partitioning_and_match_reference_softmax(
    spark, configure
):
    rows = [doc(i, text_of(prose(i % 150 if i % 3 else 0, 80))) for i in range(240)]
    vocab_sizes = VocabularySizes(words=60, spellings=20)
    scores = []
    for n_partitions in (1, 9):
        configure("spark.sql.shuffle.partitions", n_partitions)
        docs = frame(spark, rows).repartition(n_partitions)
        model = train_language_model(docs, vocab_sizes, syncs=2, shard_tokens=3000)
        scores.append([row["score"] for row in collect_in_order(model.score(docs))])
    assert scores[1] == pytest.approx(scores[0], rel=1e-7)

    words = split_words(rows[1]["text"])
    counts = Counter(
        word for row in rows for word in [*split_words(row["text"]), " end"]
    )
    symbols = [
        0,
        0,
        *model.common.look_up(Tokens.of(pa.array([rows[1]["text"]]), vocab_sizes))[1],
    ]
    contexts, positions, targets, biases = model.network._parts(
        model.network.parameters.astype(float)
    )
    expected = 0
    for word, prev2, prev1, symbol in zip(
        [*words, " end"], symbols, symbols[1:], symbols[2:]
    ):
        odds = model.network.unigram * np.exp(
            targets @ (np.append(contexts[prev2], contexts[prev1]) @ positions) + biases
        )
        expected += math.log10(
            odds[symbol] / odds.sum() * (counts[word] + 1) / model.shares[symbol]
        )
    assert scores[0][1] == pytest.approx(expected, rel=1e-6)


def test_hot_words_at_scoring_time_bypass_join_without_changing_results(
    spark, configure
):
    train_rows = [doc(i, "one two three " * 30) for i in range(20)] + [
        doc(20, "seldom seldom once")
    ]
    model = train_language_model(
        frame(spark, train_rows),
        VocabularySizes(words=60, spellings=20),
        syncs=1,
        max_common_words=50,
    )
    docs = frame(
        spark,
        [doc(0, None), doc(1, "once new"), *[doc(2, "one seldom unheard " * 20)] * 30],
    )
    expected = collect_in_order(model.score(docs))

    configure(MAX_GROUP_ROWS_SETTING, 20)
    actual = collect_in_order(model.score(docs))
    assert (
        docs.select(_explode_rare_tokens(model._common_in(docs.select("text")))).count()
        == 2
    )
    assert select_columns(actual, "n_tokens n_known") == [
        (1, 1),
        (3, 2),
        *[(61, 41)] * 30,
    ]
    for name in ("n_known", "base_score", "score"):
        assert [row[name] for row in actual] == pytest.approx(
            [row[name] for row in expected], rel=1e-9
        )


def test_duplicate_texts_are_spread_evenly_across_shards(spark):
    encoded_df = spark.range(3000).selectExpr(
        "binary(string(if(id % 3 = 0, -1, id))) AS symbols"
    )
    assignments = _assign_shards(encoded_df, 3, 4).collect()
    copies_per_shard = {
        (row.turn, row.shard): row.times for row in assignments if row.symbols == b"-1"
    }
    assert (
        sum(row.times for row in assignments) == 3000
        and sorted(copies_per_shard.values()) == [83] * 8 + [84] * 4
    )


def test_handles_empty_training_set(spark):
    model = train_language_model(frame(spark, []), syncs=1)
    assert collect_in_order(model.score(frame(spark, []))) == []
    (row,) = collect_in_order(model.score(frame(spark, [doc(1, "a b")])))
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0)
    assert row["perplexity"] == pytest.approx(len(model.shares), rel=1e-5)


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, sample_dir):
    scored = queries.language_model_scoring(spark, sample_dir).toPandas()
    held_out = scored[scored["held_out"]]
    train = scored[~scored["held_out"]]
    assert (held_out["score"] > held_out["base_score"]).mean() > 0.95
    assert (
        train["n_tokens"].sum()
        == train["n_known"].sum()
        == scored["train_tokens"].max()
    )
    assert held_out["n_known"].sum() < held_out["n_tokens"].sum()
