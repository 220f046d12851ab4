"""Tests for substring deduplication against a brute-force index of all word n-grams."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm import queries, recurring_passages, substring_dedup
from kerbside.llm.substring_dedup import remove_repeated_passages
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    doc,
    frame,
    collect_in_order,
    edge_case_documents,
    prose,
    run_sql,
    text_of,
    split_words,
)


def reference_deduplicated_words(rows: list[dict], window: int) -> list[list[str]]:
    def extract_ngrams(row: dict):
        words = split_words(row["text"]) if row["doc_id"] is not None else []
        return [
            ((row["doc_id"], pos), " ".join(words[pos : pos + window]))
            for pos in range(len(words) - window + 1)
        ]

    first_seen = {
        ngram: location
        for location, ngram in sorted(
            (entry for row in rows for entry in extract_ngrams(row)), reverse=True
        )
    }
    results = []
    for row in rows:
        removed = {
            location[1] + offset
            for location, ngram in extract_ngrams(row)
            if first_seen[ngram] < location
            for offset in range(window)
        }
        results.append(
            [
                word
                for pos, word in enumerate(split_words(row["text"]))
                if pos not in removed
            ]
        )
    return results


def assert_matches_brute_force(spark, rows: list[dict], window: int) -> list[dict]:
    results = collect_in_order(remove_repeated_passages(frame(spark, rows), window))
    for row, result, expected_words in zip(
        rows, results, reference_deduplicated_words(rows, window), strict=True
    ):
        assert split_words(result["text"]) == expected_words, row["doc_id"]
        assert (
            result["n_words"]
            == len(split_words(row["text"]))
            == len(expected_words) + result["n_removed"]
        )
        assert result["n_removed"] or result["text"] == row["text"]
    return results


def test_deduplicates_shared_passages_copies_and_edge_cases(spark):
    passage = prose(0, 200)
    long_words = [letter * 40_000 for letter in "abcdefghijklmnopqrstu"]
    rows = [
        doc(5, "Intro\n\n" + "\t".join(passage[60:80]) + "  outro\n"),
        doc(6, text_of(prose(6, 30), passage[100:119], prose(7, 30))),
        doc(-3, text_of(passage)),
        doc(None, text_of(passage)),
        doc(7, text_of(["echo"] * 5000)),
        doc(8, text_of(prose(8, 7) * 40)),
        doc(9, text_of(prose(9005, 160_000)[-5000:])),
        *[doc(doc_id, text_of(long_words)) for doc_id in (10, 11)],
        *[
            doc(doc_id, text_of(passage[:90], prose(doc_id, 1), passage[91:]))
            for doc_id in range(100, 160)
        ],
        *edge_case_documents(),
    ]
    results = assert_matches_brute_force(spark, rows, 20)
    assert (results[0]["text"], results[0]["removed"]) == (
        "Intro\n\noutro\n",
        [{"start": 1, "end": 21}],
    )


@pytest.mark.parametrize("window", [1, 9])
def test_random_texts_from_two_word_vocabulary_match_reference(spark, window):
    rng = Random(window)
    rows = [
        doc(rng.randrange(12), text_of(rng.choices("ab", k=rng.randrange(90))))
        for _ in range(15)
    ]
    assert_matches_brute_force(spark, rows, window)


def test_long_texts_are_streamed_in_segments_with_bounded_shards(spark, monkeypatch):
    segment_size = recurring_passages.SEGMENT_WORDS
    compile_shard = substring_dedup._compile

    def compile_with_size_check(passages: pa.StructArray):
        assert len(passages) < segment_size / 20
        return compile_shard(passages)

    source = prose(1, 8 * segment_size)
    target = prose(2, 8 * segment_size)
    # Single windows and longer passages that end at, span or start at a segment boundary.
    placements = [(20, 20), (19, 20), (10, 20), (1, 20), (0, 20), (1, 300), (150, 300)]
    for boundary, (offset, length) in enumerate(placements, 1):
        target[
            boundary * segment_size - offset : boundary * segment_size - offset + length
        ] = source[segment_size - 5 * boundary :][:length]
    monkeypatch.setattr(substring_dedup, "_compile", compile_with_size_check)
    results = assert_matches_brute_force(
        spark,
        [doc(n, text_of(words)) for n, words in enumerate([source, source, target])],
        20,
    )
    assert (
        results[1]["removed"] == [{"start": 0, "end": 8 * segment_size}]
        and len(results[2]["removed"]) == 7
    )


def test_phrase_in_every_document_does_not_skew_buckets():
    bucket_sizes = np.zeros(50)
    for task in range(100):
        batch = pa.record_batch(
            {
                "doc_id": range(50 * task, 50 * task + 50),
                "text": [text_of(prose(0, 20))] * 50,
            }
        )
        for packed in recurring_passages._partition_occurrences(
            recurring_passages._iter_anchors([batch], 20), len(bucket_sizes)
        ):
            bucket_sizes[packed["bucket"].to_numpy()] += [
                len(records) for records in packed["records"].to_pylist()
            ]
    assert bucket_sizes.max() < bucket_sizes.sum() / 10


def test_phrase_in_every_document_does_not_skew_origin_lookups(
    spark, tiny_tasks, monkeypatch
):
    monkeypatch.setattr(recurring_passages, "_TEXT_BYTES_PER_BUCKET", 5000)
    phrase = text_of(prose(0, 20))
    docs_df = spark.range(2000, numPartitions=4).selectExpr(
        "id AS doc_id", f"'{phrase}' AS text"
    )
    passages = recurring_passages.find_recurring_passages(docs_df, 20).toArrow()
    assert set(passages["passage"].to_pylist()) == {phrase} and set(
        passages["doc_id"].to_pylist()
    ) == set(range(1, 2000))
    assert np.bincount(passages["origin_id"].to_numpy()).max() < 700


def test_empty_input(spark):
    assert collect_in_order(remove_repeated_passages(frame(spark, []))) == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.substring_dedup(spark, sample_dir),
        run_sql(queries.SUBSTRING_DEDUP_SQL, sample_dir),
    )
