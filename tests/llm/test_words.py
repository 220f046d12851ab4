"""Test vectorized word splitting and hashing against a pure-Python reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from kerbside.llm.frames import stash_columns, chunk_slices, restore_columns
from kerbside.llm.words import Words, window_hashes
from tests.llm.corpus import split_words

TEXTS = st.lists(
    st.none() | st.text("aab\x00é😀  \n\x0b\x1c\xa0", max_size=60), max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_tokenization_matches_reference_and_hashes_are_one_to_one(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(expected))
        == len(set(words.hashes()))
        == len(set(zip(expected, words.hashes())))
    )


def test_hashes_depend_on_every_byte_and_on_order():
    variants = ["a" * offset + "b" + "a" * (40 - offset) for offset in range(41)]
    assert len(set(Words.of(pa.array(variants)).hashes())) == 41
    first, swapped, repeated, _ = window_hashes(
        Words.of(pa.array(["x y x y"])).hashes(), 2
    )
    assert first == repeated != swapped


def test_chunk_slices_limits_size_without_splitting_rows():
    assert chunk_slices(pa.array(["a" * 600_000] * 3 + ["a" * 3_000_000, None])) == [
        slice(0, 2),
        slice(2, 4),
        slice(4, 5),
    ]
    assert (
        max(chunk.stop - chunk.start for chunk in chunk_slices(pa.array([""] * 5000)))
        == 2048
    )


def test_output_column_replaces_existing_columns_case_insensitively(spark):
    df = spark.range(1).select(
        lit("old").alias("Score"), "id", lit("older").alias("score")
    )
    assert restore_columns(
        stash_columns(df, id="int"), df, score="id + 7"
    ).first().asDict() == {"score": 7, "id": 0}
