"""Tests for text metrics against a Python reference, adaptive limits, and ranker accuracy on held-out labels."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm import queries
from kerbside.llm.quality_ranker import (
    _RIDGE,
    PASS_THRESHOLD,
    _extract_features,
    fit_to_labels,
    fit_to_preferences,
)
from kerbside.llm.quality_rules import (
    compute_adaptive_limits,
    apply_quality_rules,
    evaluate_quality,
    sketch_signals,
)
from kerbside.llm.text_measures import compute_text_metrics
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

BASE_FEATURES = "n_words word_chars n_symbols n_dup_lines n_repeat_words"


def plain_measures(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts, chars = Counter(trigrams), "".join(words)
    repeated = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        len(chars),
        sum(map(chars.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def make_clean_text(seed: int) -> str:
    return text_of(prose(seed, 60 + seed % 40))


def make_corrupted_text(seed: int) -> str:
    """Return synthetic text corrupted by inserting symbols between words."""
    return make_clean_text(seed).replace(" ", " $$ ")


@given(st.lists(st.none() | st.text("ab#é😀\xa0   \n\n\r", max_size=80), max_size=5))
@settings(deadline=None)
def test_text_metrics_match_reference(texts):
    metrics = compute_text_metrics(pa.array(texts, pa.string()))
    assert list(zip(*[metrics[name] for name in BASE_FEATURES.split()])) == list(
        map(plain_measures, texts)
    )


def test_limits_adapt_to_language_and_source(spark):
    half_repeated = prose(1, 15) + prose(2, 30) + prose(1, 15)
    cases = [
        *[(doc(doc_id, make_clean_text(doc_id)), True) for doc_id in range(250)],
        *[
            (doc(doc_id, make_corrupted_text(doc_id), source="prices"), True)
            for doc_id in range(300, 350)
        ],
        *[
            (doc(doc_id, make_corrupted_text(doc_id), lang="xx"), True)
            for doc_id in range(400, 450)
        ],
        *[
            (doc(doc_id, make_clean_text(doc_id), None, None), True)
            for doc_id in range(500, 600)
        ],
        (doc(600, make_corrupted_text(600)), False),
        (doc(601, make_corrupted_text(601), source="tiny"), False),
        (doc(602, make_corrupted_text(602), "xx", "tiny"), True),
        (doc(603, make_corrupted_text(603), "rare"), False),
        (doc(604, make_corrupted_text(604), None, None), False),
        (doc(605, text_of(prose(605, 49))), False),
        (doc(606, text_of(prose(606, 50))), True),
    ]
    rows = [row for row, _ in cases] + edge_case_documents()
    rows += [
        doc(700, text_of(half_repeated)),
        doc(701, text_of(half_repeated[:20], half_repeated[21:])),
    ]
    results = collect_in_order(apply_quality_rules(frame(spark, rows)))
    assert [row["kept"] for row in results[: len(cases)]] == [
        should_keep for _, should_keep in cases
    ]
    assert select_columns(results, BASE_FEATURES) == [
        plain_measures(row["text"]) for row in rows
    ]
    assert [row["base_failed"] for row in results[-3:]] == [True, False, True]
    assert not any(row["base_failed"] and row["kept"] for row in results)


def test_outlier_detection_matches_exact_iqr_reference(spark):
    rng, rows, expected = Random(0), [], []
    for source, median_symbols in (("few", 1), ("many", 6)):
        texts = [
            make_clean_text(n).replace(
                " ", "# ", int(rng.lognormvariate(0, 1.2) * median_symbols)
            )
            for n in range(201)
        ]
        ratios = np.array(
            [
                n_symbols / n_words
                for n_words, _, n_symbols, *_ in map(plain_measures, texts)
            ]
        )
        q1, q3 = np.quantile(ratios, [0.25, 0.75], method="inverted_cdf")
        rows += [doc(1, text, source=source) for text in texts]
        expected += list(ratios > q3 + 3 * max(q3 - q1, 0.03))
    results = collect_in_order(apply_quality_rules(frame(spark, rows)))
    assert (
        ["symbols" in row["outliers"] for row in results]
        == [not row["kept"] for row in results]
        == expected
    )
    assert sum(expected) > 10


def test_merged_batch_sketches_give_same_limits_as_full_sketch(spark):
    docs_df = frame(
        spark, [doc(doc_id, make_clean_text(doc_id)) for doc_id in range(80)]
    )
    merged_df = sketch_signals(docs_df.where("doc_id < 30")).union(
        sketch_signals(docs_df.where("doc_id >= 30"))
    )
    assert (
        compute_adaptive_limits(merged_df).collect()
        == compute_adaptive_limits(sketch_signals(docs_df)).collect()
    )


def test_rules_keep_high_quality_sample_documents(spark, sample_dir):
    labeled_df = queries.quality_rules(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = (
        labeled_df.where("n_words >= 50").toPandas().groupby("quality")["kept"].mean()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05


def make_labels(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_ranker_handles_noisy_labels_and_edge_case_rows(spark):
    rows = [
        doc(
            doc_id,
            make_corrupted_text(doc_id) if doc_id % 4 == 0 else make_clean_text(doc_id),
        )
        for doc_id in range(80)
    ]
    rows += [doc(99, make_clean_text(1), "other", "other"), *edge_case_documents()]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(40)] * 2
    labels += [(1, 0), (2, None), (None, 0), (5000, 0), (9000, 1), (9007, 1), (9008, 1)]
    docs_df = frame(spark, rows)
    results = collect_in_order(
        fit_to_labels(docs_df, make_labels(spark, labels), max_examples=35).score(
            docs_df
        )
    )
    assert [row["accepted"] for row in results[:80]] == [
        doc_id % 4 > 0 for doc_id in range(80)
    ]
    assert all(
        0 <= row["score"] <= 1 and row["accepted"] == (row["score"] >= PASS_THRESHOLD)
        for row in results
    )
    assert [row["score"] for row in results[80:84]] == [results[1]["score"], 0, 0, 0]


def test_pairwise_ranker_orders_documents_and_rejects_bottom_quantile(spark):
    docs_df = frame(
        spark, [doc(n, make_clean_text(0).replace(" ", "## ", n)) for n in range(50)]
    )
    pairs = [(doc_id, doc_id + 6) for doc_id in range(0, 44, 2)] + [(None, 1), (1, 777)]
    ranker = fit_to_preferences(
        docs_df,
        spark.createDataFrame(pairs, "winner long, loser long"),
        reject_share=0.2,
    )
    results = collect_in_order(ranker.score(docs_df))
    assert (np.diff([row["score"] for row in results]) < 0).all()
    assert [row["accepted"] for row in results] == [True] * 40 + [False] * 10

    # The loss is strictly convex, so a zero gradient identifies the unique optimal weights.
    features = _extract_features(pa.array([row["text"] for row in results]))
    differences = np.array(
        [features[winner] - features[loser] for winner, loser in pairs[:-2]]
    )
    log_likelihood_gradient = (
        1 / (1 + np.exp(differences @ ranker.weights))
    ) @ differences
    assert log_likelihood_gradient == pytest.approx(_RIDGE * ranker.weights, abs=1e-4)


@pytest.mark.parametrize(
    "rows",
    [[], [doc(1, make_clean_text(1)), doc(2, "")]],
    ids=["no documents", "no bad example"],
)
def test_handles_insufficient_training_data(spark, rows):
    docs_df = frame(spark, rows)
    expected = [bool(row["text"]) for row in rows]
    assert [
        row["accepted"]
        for row in collect_in_order(
            fit_to_labels(docs_df, make_labels(spark, [(1, 1)])).score(docs_df)
        )
    ] == expected
    assert [
        row["kept"] for row in collect_in_order(apply_quality_rules(docs_df))
    ] == expected


def test_ranker_predicts_held_out_sample_labels(spark, sample_dir):
    labels = run_sql("FROM labels", sample_dir).to_pandas()
    scored = queries.quality_classifier(spark, sample_dir).toPandas().merge(labels)
    held_out = scored[scored["held_out"]]
    assert (
        len(held_out) > 50
        and (held_out["predicted"] == held_out["quality"]).mean() > 0.97
    )


@pytest.mark.parametrize("rows", [edge_case_documents(), []], ids=["odd", "none"])
def test_single_pass_evaluation_matches_two_pass(spark, rows):
    docs_df = frame(spark, rows)
    single_pass_df = evaluate_quality(docs_df)
    two_pass_df = apply_quality_rules(docs_df).drop("text")
    assert (
        single_pass_df.columns == two_pass_df.columns
        and single_pass_df.orderBy("place").collect()
        == two_pass_df.orderBy("place").collect()
    )
