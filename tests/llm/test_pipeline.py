"""Tests for each stage of the corpus pipeline. The low-quality documents and the email address are synthetic."""

import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT,
    doc,
    frame,
    edge_case_documents,
    prose,
    text_of,
    split_words,
)

BENCHMARK_ITEM = prose(1000, 30)
JUNK_DOC_IDS = range(0, 60, 5)


@pytest.fixture
def folder(tmp_path) -> str:
    tables = {
        "documents": DOCUMENT.empty_table(),
        "labels": pa.table(
            {
                "doc_id": range(40),
                "quality": [int(doc_id not in JUNK_DOC_IDS) for doc_id in range(40)],
            }
        ),
        "benchmark": pa.table({"item_id": [1], "text": [text_of(BENCHMARK_ITEM)]}),
    }
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_each_stage_applies_only_its_own_transformation(spark, folder):
    rows = [
        doc(
            n,
            (" ## " if n in JUNK_DOC_IDS else " ").join(prose(n, 40 + 5 * n)),
            source=f"s{n % 2}",
        )
        for n in range(60)
    ]
    rows += [
        doc(100, rows[21]["text"]),
        doc(101, rows[21]["text"] + " and more"),
        doc(102, text_of(prose(102, 80), BENCHMARK_ITEM)),
        doc(103, text_of(prose(103, 150), ["someone@mail.example"])),
        *[row for row in edge_case_documents() if len(split_words(row["text"])) > 50],
        doc(104, text_of(prose(104, 80)), None, None) | {"n_chars": None},
    ]
    blank_rows = [row for row in edge_case_documents() if not split_words(row["text"])]
    conflicting_columns = dict.fromkeys(
        ["accepted", "kept", "contaminated", "spans", "copy"], lit("extra")
    )

    def run_stage(stage, input_rows: list[dict]) -> list[dict]:
        return (
            stage(
                spark,
                frame(spark, input_rows + blank_rows).withColumns(conflicting_columns),
                folder,
            )
            .toArrow()
            .to_pylist()
        )

    def count_ids(records: list[dict]) -> Counter:
        return Counter(row["doc_id"] for row in records)

    remaining, dropped_ids = rows, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = run_stage(stage, remaining)
        assert list(result[0]) == DOCUMENT.names and count_ids(result) <= count_ids(
            remaining + blank_rows
        )
        dropped_ids.append(count_ids(remaining + blank_rows) - count_ids(result))
        remaining = [row for row in result if row not in blank_rows]
    assert dropped_ids == [
        Counter(JUNK_DOC_IDS) + count_ids(blank_rows),
        Counter([100, 101, 9007]),
        Counter([102]),
        Counter(),
    ]
    remaining_by_id = {row["doc_id"]: row for row in remaining}
    assert (
        remaining_by_id[103] == doc(103, text_of(prose(103, 150), ["[EMAIL]"]))
        and remaining_by_id[21] == rows[21]
    )

    mixed = run_stage(corpus_pipeline.STAGES[-1][1], remaining)
    assert (
        set(count_ids(mixed)) < set(count_ids(remaining + blank_rows))
        and max(row["copy"] for row in mixed) > 0
    )


def test_sample_is_filtered_deduplicated_decontaminated_and_redacted(spark, data_root):
    data_dir = data_root / "sf0.001"
    texts = {
        row.doc_id: row.text
        for row in corpus_pipeline.run(spark, str(data_dir)).collect()
    }
    labels, benchmark = (
        pq.read_table(data_dir / f"{name}.parquet").to_pylist()
        for name in ("labels", "benchmark")
    )
    quality_labels = [row["quality"] for row in labels if row["doc_id"] in texts]
    assert len(set(texts.values())) == len(texts) > 50 and sum(
        quality_labels
    ) > 0.9 * len(quality_labels)
    corpus_text = "\n".join(texts.values())
    assert not any(item["text"] in corpus_text for item in benchmark)
    assert "[EMAIL]" in corpus_text and not re.search(r"\w@\w+\.\w", corpus_text)


def test_empty_input(spark, folder):
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.isEmpty() and result_df.columns[: len(DOCUMENT)] == DOCUMENT.names
