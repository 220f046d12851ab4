"""Helpers for building small test corpora. All texts are synthetic."""

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "row node bucket cut passages measures limits sums rate first keys best template _carried_0 a.b"
# An output column of each operator, which must overwrite any input column with the same name.
OVERWRITTEN_COLUMNS = (
    "kept score spans matches n_words n_tokens n_links verdict copy templated"
)

# Fragments that tokenizers handle differently: whitespace variants, marks, casing, contractions and special tokens.
EDGE_CASE_FRAGMENTS = [
    *[" "] * 12,
    *"\n\t\r\x0b\x1c\x00\x7f\x85\xa0\u1680\u2003\u2028\u200b\u3000\ufeff\ufffd\u0301\u2581",
    *"the The unbelievable ing a aa é É İ ß ΟΔΟΣ мир 日本語 한 ﬁ ① ½ 😀 © — 7 2024 's 'LL ' , ... </w> <0x41>".split(),
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|> <s> </s> <unk>".split(),
]

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def prose(seed: int, length: int) -> list[str]:
    """Generate a random word sequence that is unlikely to recur with another seed."""
    rng = Random(seed)
    syllables = "ba de fi go hu ké la mi no pu ra sö ti vu".split()
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(length)]


def generate_edge_case_texts(count: int) -> list[str]:
    """Generate short random strings from ``EDGE_CASE_FRAGMENTS``."""
    rng = Random(count)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 25)))
        for _ in range(count)
    ]


def text_of(*parts: list[str]) -> str:
    """Join the words of all parts with spaces."""
    return " ".join(word for part in parts for word in part)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER) if lower else text or ""
    )


def doc(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    """Build a row for the documents table."""
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def edge_case_documents() -> list[dict]:
    """Return documents with nulls, empty and very long texts, a duplicate row and a duplicate ID. IDs start at 9000."""
    return [
        doc(9000, None),
        doc(9001, ""),
        doc(9002, " \t\r\n\x0b\x0c "),
        doc(9003, "Solo"),
        doc(9004, "no\xa0break\x00 \x1c 😀 É é", None, None),
        doc(9005, text_of(prose(9005, 160_000))),
        doc(9006, "x" * 300_000),
        *[doc(9007, text_of(prose(9007, 70)))] * 2,
        doc(9008, text_of(prose(9008, 70))),
        doc(9008, text_of(prose(9009, 70))),
        doc(None, text_of(prose(9010, 70))),
        doc(None, None, None, None),
    ]


def frame(
    spark: SparkSession, rows: list[dict], schema: pa.Schema = DOCUMENT
) -> DataFrame:
    """Build a 3-partition DataFrame with a ``place`` row index, ``CONFLICTING_COLUMNS`` and ``OVERWRITTEN_COLUMNS``."""
    table = pa.Table.from_pylist(rows, schema).append_column(
        "place", pa.array(range(len(rows)), pa.int64())
    )
    for name in f"{CONFLICTING_COLUMNS} {OVERWRITTEN_COLUMNS}".split():
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def collect_in_order(df: DataFrame) -> list[dict]:
    """Collect rows derived from ``frame`` in ``place`` order, checking that ``CONFLICTING_COLUMNS`` are unchanged."""
    rows = df.toArrow().sort_by("place").to_pylist()
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS.split()
    )
    return rows


def select_columns(rows: list[dict], column_names: str) -> list[tuple]:
    """Return a tuple per row with the values of the space-separated ``column_names``."""
    return [tuple(row[name] for name in column_names.split()) for row in rows]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against views of the text tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(statement).to_arrow_table()
