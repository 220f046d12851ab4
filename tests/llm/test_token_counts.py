"""Tests for token counts against the reference tokenizer libraries. All texts are synthetic."""

import json
from functools import cache
from random import Random
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kerbside.llm import queries
from kerbside.llm.encoders import resolve_tokenizer_path
from kerbside.llm.piece_counts import SentencePieceCounter
from kerbside.llm.segments import SegmentCache, Segments
from kerbside.llm.token_counts import TokenCounter, count_tokens
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_FRAGMENTS,
    doc,
    frame,
    collect_in_order,
    edge_case_documents,
    select_columns,
    generate_edge_case_texts,
)

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", SENTENCEPIECE_MODEL]


@cache
def library(name: str) -> Tokenizer | SentencePieceProcessor:
    return (
        SentencePieceProcessor if name == SENTENCEPIECE_MODEL else Tokenizer.from_file
    )(str(resolve_tokenizer_path(name)))


@cache
def counter(name: str) -> TokenCounter | SentencePieceCounter:
    return (SentencePieceCounter if name == SENTENCEPIECE_MODEL else TokenCounter)(
        resolve_tokenizer_path(name)
    )


def count_tokens_with_library(name: str, texts: list[str | None]) -> list[int]:
    if name == SENTENCEPIECE_MODEL:
        return [len(library(name).encode(text or "")) for text in texts]
    return list(
        map(
            len,
            library(name).encode_batch_fast(
                [text or "" for text in texts], add_special_tokens=False
            ),
        )
    )


def count_tokens_by_segment(name: str, texts: list[str]) -> list[int]:
    texts = (
        [text and f" {text}" for text in texts]
        if name == SENTENCEPIECE_MODEL
        else texts
    )
    segments = Segments.of(pa.array(texts, pa.string()))
    return segments.total(counter(name).count(segments.values).to_numpy()).tolist()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        max_size=20,
    )
)
def test_counts_match_library_for_arbitrary_text(name, texts):
    assert count_tokens_by_segment(name, texts) == count_tokens_with_library(
        name, texts
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_match_library_for_repeated_runs_and_long_words(name):
    runs = [
        unit * repeats
        for unit in ("a", "ab", "aab", "!", "=", " ", "\n", "é", "😀", "0")
        for repeats in range(40)
    ]
    runs += [unit * 100_000 for unit in (" ", "=", "ab")]
    word_lengths = {"acgt": 50_000, "etaoinsh": 20_000, ascii_lowercase: 300_000}
    texts = runs + [
        "".join(Random(1).choices(alphabet, k=length))
        for alphabet, length in word_lengths.items()
    ]
    assert count_tokens_by_segment(name, texts) == count_tokens_with_library(
        name, texts
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_match_library_for_edge_case_rows(spark, name):
    rows = edge_case_documents() + [
        doc(doc_id, text) for doc_id, text in enumerate(generate_edge_case_texts(1500))
    ]
    docs_df = frame(spark, rows).withColumn("N_Tokens", lit("replaced"))
    counts = count_tokens_with_library(name, [row["text"] for row in rows])
    expected = [
        (len((row["text"] or "").encode()), count, count > 20)
        for row, count in zip(rows, counts)
    ]
    result_df = count_tokens(docs_df, resolve_tokenizer_path(name), max_tokens=20)
    assert (
        select_columns(collect_in_order(result_df), "n_bytes n_tokens over_limit")
        == expected
    )
    assert {20, 21} <= set(counts)


def test_empty_input_and_invalid_utf8(spark):
    path = resolve_tokenizer_path(TOKENIZER_FILES[0])
    assert collect_in_order(count_tokens(frame(spark, []), path)) == []
    invalid_utf8_df = count_tokens(
        spark.sql("SELECT string(X'6F6B20FF78') AS text"), path
    )
    assert_same_rows(
        invalid_utf8_df.select("n_bytes", "n_tokens"),
        [(5, *count_tokens_with_library(TOKENIZER_FILES[0], ["ok �x"]))],
    )


def test_full_cache_evicts_entries_and_returns_correct_results(monkeypatch):
    monkeypatch.setattr("kerbside.llm.segments._MEMO_BYTES", 400)
    cache_misses = []

    def record_misses(segments: pa.Array) -> pa.Array:
        cache_misses.extend(segments.to_pylist())
        return segments

    segment_cache = SegmentCache(record_misses)
    for seed in range(20):
        segments = pa.array(
            [b"the", *[b"%d" % n for n in Random(seed).choices(range(200), k=50)]],
            pa.large_binary(),
        )
        assert segment_cache(segments).equals(segments)
    assert cache_misses.count(b"the") == 1 and len(cache_misses) > len(
        set(cache_misses)
    )


@pytest.mark.parametrize(
    "spoil",
    [
        lambda config: config["model"]["merges"].reverse(),
        lambda config: config["model"]["merges"].append(config["model"]["merges"][0]),
        lambda config: config["model"].update(dropout=0.1),
        lambda config: config["model"]["vocab"].update(ofĠthe=50257),
        lambda config: config["model"]["vocab"].update(ofĠthe=50300),
        lambda config: config["added_tokens"][0].update(rstrip=True),
        lambda config: config.update(normalizer={"type": "Prepend", "prepend": "x"}),
        lambda config: config.update(pre_tokenizer={"type": "Whitespace"}),
    ],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, spoil):
    config = json.loads(resolve_tokenizer_path("byte_bpe_50k.json").read_bytes())
    spoil(config)
    (tmp_path / "spoilt.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        TokenCounter(tmp_path / "spoilt.json")


@pytest.mark.parametrize(
    ("addition", "reason"),
    [
        (b"\x12\x02\x18\x01", "BPE"),
        (b"\x12\x03\x98\x02\x00", "fallback"),
        (b"\n\x07\n\x03<x>\x18\x04", "user"),
    ],
    ids=["unigram", "no byte fallback", "user-defined piece"],
)
def test_rejects_unsupported_sentencepiece_model(tmp_path, addition, reason):
    # A field appended to a protocol buffer overrides or extends the earlier ones.
    (tmp_path / "spoilt.model").write_bytes(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL).read_bytes() + addition
    )
    with pytest.raises(ValueError, match=reason):
        SentencePieceCounter(tmp_path / "spoilt.model")


def test_sentencepiece_counts_match_library_for_sample_documents(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    result_df = count_tokens(
        queries.read_table(spark, sample_dir, "documents"),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL),
    )
    expected = list(
        zip(
            docs["doc_id"], count_tokens_with_library(SENTENCEPIECE_MODEL, docs["text"])
        )
    )
    assert_same_rows(result_df.select("doc_id", "n_tokens"), expected)


def test_query_matches_library(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    counts = count_tokens_with_library(
        queries.COUNTED_TOKENIZER, [row["text"] for row in docs]
    )
    expected = [
        (row["doc_id"], len(row["text"].encode()), count, count > 2048)
        for row, count in zip(docs, counts)
    ]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)
