"""Tests for benchmark contamination detection, checked against a brute-force sliding-window search."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm import queries
from kerbside.llm.decontamination import find_contamination
from kerbside.llm.item_index import ItemIndex, ContaminationCriteria
from kerbside.llm.simhash import HammingIndex
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    doc,
    frame,
    collect_in_order,
    edge_case_documents,
    prose,
    run_sql,
    text_of,
)

ITEM = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def make_benchmark(spark, texts: list[str | None]):
    return frame(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in enumerate(texts)],
        ITEM,
    )


@pytest.mark.parametrize(("radius", "blocks"), [(3, 4), (17, 6), (9, 4), (24, 9)])
def test_hamming_index_finds_exactly_the_fingerprints_within_radius(radius, blocks):
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(0, 1 << 64, 300, np.uint64)
    classes = np.arange(300) % 3
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: radius + i % 2])
        for i in range(300)
    ]
    probes = fingerprints ^ np.array(flip_masks, np.uint64)
    is_match = (np.bitwise_count(probes[:, None] ^ fingerprints) <= radius) & (
        classes[:, None] == classes
    )
    matches = HammingIndex.of(fingerprints, classes, radius, blocks).search(
        probes, classes
    )
    assert np.array_equal(matches, np.nonzero(is_match)) and is_match.sum() >= 150


def test_window_pruning_misses_no_matches(spark):
    rng = Random(0)
    items = [rng.choices("abc", k=rng.randint(4, 12)) for _ in range(12)]
    texts = [rng.choices("abc", k=rng.randint(0, 80)) for _ in range(40)]
    doc_freq = Counter(
        shingle for item in items for shingle in set(zip(item, item[1:], item[2:]))
    )

    def idf_weight(bag: Counter) -> float:
        return sum(
            count * round(100 * math.log1p(12 / max(doc_freq[shingle], 1)))
            for shingle, count in bag.items()
        )

    def max_jaccard(text: list[str], item: list[str]) -> float:
        windows = (
            text[max(start, 0) : start + len(item)]
            for start in range(-len(item), len(text))
        )
        bags = [Counter(zip(w, w[1:], w[2:])) for w in windows]
        item_bag = Counter(zip(item, item[1:], item[2:]))
        return max(
            idf_weight(bag & item_bag) / idf_weight(bag | item_bag) for bag in bags
        )

    docs = frame(spark, [doc(i, text_of(text)) for i, text in enumerate(texts)])
    full_radius = ContaminationCriteria(radius=64, blocks=32)
    results = collect_in_order(
        find_contamination(
            docs, make_benchmark(spark, list(map(text_of, items))), full_radius
        )
    )
    expected = [
        {
            i: sim
            for i, item in enumerate(items)
            if (sim := max_jaccard(text, item)) >= 0.5
        }
        for text in texts
    ]
    assert [
        {match["item_id"]: match["similarity"] for match in row["matches"]}
        for row in results
    ] == expected
    assert 20 < sum(map(len, expected)) < 400


def test_matches_are_independent_of_preceding_texts_in_batch():
    rng = Random(0)
    items = [text_of(rng.choices("abc", k=rng.randint(4, 12))) for _ in range(12)]
    texts = pa.array(
        text_of(rng.choices("abc", k=rng.randint(0, 20))) for _ in range(300)
    )
    index = ItemIndex(
        pa.table({"item_id": range(12), "text": items}), ContaminationCriteria()
    )
    unbatched_matches = [
        match
        for i in range(len(texts))
        for match in index.search(texts[i : i + 1])[1].to_pylist()
    ]
    assert index.search(texts)[1].to_pylist() == unbatched_matches


@pytest.mark.parametrize("index_bytes", [1 << 20, 8000])
def test_detects_verbatim_and_edited_items_among_edge_case_rows(spark, index_bytes):
    items = [prose(i, 14 + i) for i in range(40)]
    edited_items = [[*item[:7], "edit", *item[8:]] for item in items]
    contaminated = [
        text_of(prose(100 + i, 50), item, prose(200 + i, 9))
        for i, item in enumerate(edited_items)
    ]
    contaminated += [
        "“" + ",\n".join(items[0]).upper() + "”!!",
        text_of(prose(300, 150_000), items[1]),
        text_of(items[2][:-2]),
    ]
    clean = [
        text_of(sorted(items[30])),
        text_of(items[30][:8], prose(301, 60)),
        "yes or no",
    ]
    rows = [
        *(doc(i, text) for i, text in enumerate(contaminated + clean)),
        *edge_case_documents(),
    ]
    items_df = make_benchmark(spark, [*map(text_of, items), None, "", "yes"])
    results = collect_in_order(
        find_contamination(
            frame(spark, rows), items_df.union(items_df), index_bytes=index_bytes
        )
    )
    expected = [[item_id] for item_id in [*range(40), 0, 1, 2]] + [[]] * (
        len(rows) - len(contaminated)
    )
    assert [
        [match["item_id"] for match in row["matches"]] for row in results
    ] == expected
    assert [row["contaminated"] for row in results] == list(map(bool, expected))
    assert results[41]["matches"] == [
        {"similarity": 1.0, "item_id": 1, "first_word": 150_000, "n_words": 15}
    ]


def make_perturbed_copies(items: list[list[str]], n_copies: int) -> list[str]:
    """Perturb the items by truncation, word substitution or insertion, ranging from unchanged to undetectable."""
    rng, texts = Random(1), []
    for i, item in enumerate(items * n_copies):
        words, filler = list(item), prose(10_000 + i, 80)
        if i % 4 < 2:
            words = words[: int(len(item) * rng.uniform(0.45, 1))]
        for _ in range(rng.randint(0, len(item) // 6) if i % 4 > 1 else 0):
            position = rng.randrange(len(words))
            words[position : position + i % 2] = [filler.pop()]
        texts.append(
            text_of(filler[:30], words, filler[30:60]) if i % 4 else text_of(words)
        )
    return texts


def test_recall_is_high_in_every_similarity_band():
    items = [prose(i, 15 + i % 46) for i in range(301)]
    table = pa.table({"item_id": range(301), "text": list(map(text_of, items))})
    texts = pa.array(make_perturbed_copies(items, 12))
    (detected, _), (expected, matches) = (
        ItemIndex(table, criteria).search(texts)
        for criteria in (ContaminationCriteria(), ContaminationCriteria(radius=64))
    )
    bands = (20 * matches.field("similarity").to_numpy()).astype(int)
    for band in range(10, 20):
        assert (bands == band).sum() > 50 and np.isin(
            expected[bands == band], detected
        ).mean() >= 0.95


def test_matches_are_independent_of_index_size_limit(spark, no_broadcast):
    boilerplate = [prose(5000 + i, 4 + i % 9) for i in range(12)]
    items = [
        boilerplate[i % 12] + prose(i, 3 + i % 30) + boilerplate[i % 5]
        for i in range(201)
    ]
    texts = [
        text_of(boilerplate[i % 7], [text])
        for i, text in enumerate(make_perturbed_copies(items, 2))
    ]
    docs = frame(
        spark, [doc(i, text) for i, text in enumerate(texts + texts[:1] * 200)]
    )
    items_df = make_benchmark(spark, list(map(text_of, items)))
    expected, actual = (
        collect_in_order(find_contamination(docs, items_df, index_bytes=size))
        for size in (1 << 20, 0)
    )
    assert (
        actual == expected
        and 200 < sum(row["contaminated"] for row in expected[:402]) < 400
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        collect_in_order(
            find_contamination(frame(spark, []), make_benchmark(spark, ["a b c"]))
        )
        == []
    )
    assert not collect_in_order(
        find_contamination(frame(spark, [doc(1, "a b c")]), make_benchmark(spark, []))
    )[0]["contaminated"]


def test_query_matches_verbatim_search_on_sample_data(spark, sample_dir):
    verbatim_sql = """
        SELECT doc_id, (SELECT count(*) FROM benchmark b WHERE contains(upper(d.text), upper(b.text))) AS n_items
        FROM documents d"""
    result_df = queries.benchmark_decontamination(spark, sample_dir)
    assert_same_rows(
        result_df.select("doc_id", "n_items"), run_sql(verbatim_sql, sample_dir)
    )
