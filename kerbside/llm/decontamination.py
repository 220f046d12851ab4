"""Find benchmark items that have leaked into documents, verbatim or lightly edited.

Matching uses an ``ItemIndex``. A small benchmark is sent to every task, so documents are scanned without a shuffle.
With a large one, each document is joined only to candidate items with enough shingle overlap to match. Both strategies
compute shingle weights over the whole benchmark, so they return the same matches.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    flatten,
    floor,
    log1p,
    monotonically_increasing_id,
    octet_length,
    rint,
    struct,
    when,
)

from kerbside.llm.bloom import BlockedBloomFilter
from kerbside.llm.crowds import Crowds
from kerbside.llm.frames import (
    stash_columns,
    once,
    chunk_slices,
    restore_columns,
    row_key,
    materialise_and_clean_shuffle,
    chunked_arrow_udf,
    select_and_cast,
)
from kerbside.llm.item_index import (
    WEIGHT_SCALE,
    ShingleFrequencies,
    ItemIndex,
    ContaminationCriteria,
    ShingledTexts,
    group_by_text,
)

_MATCHES_SCHEMA = (
    "array<struct<similarity: double, item_id: long, first_word: long, n_words: long>>"
)
# An item's most frequent shingles, up to this fraction of its match threshold, are assumed present and not joined on.
_ASSUMED_SHARE = 0.6


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
    index_bytes: int = 1 << 20,
) -> DataFrame:
    """Add a ``contaminated`` flag and ``matches``, the best window per leaked item in descending order of similarity.

    Each match has ``similarity``, ``item_id``, ``first_word`` and ``n_words``; ties go to the earliest window.
    Words are case-insensitive alphanumeric sequences, and windows are truncated at text boundaries.
    Null texts, and texts or items shorter than one shingle, never match. Benchmark items are deduplicated.
    Texts are never truncated, empty input gives empty output, and result columns overwrite any of the same name.

    A benchmark of up to ``index_bytes`` is sent to every task. A larger one requires two passes over the documents.
    """
    items = (
        select_and_cast(benchmark, item_id="long", text="string")
        .dropna(subset="text")
        .distinct()
    )
    df = stash_columns(docs, doc_id="long", text="string")
    # Include a fixed per-item overhead, since even short items take up space in the Hamming index.
    if (items.agg(F.sum(octet_length("text") + 128)).first()[0] or 0) <= index_bytes:
        index = ItemIndex(items.toArrow(), criteria)
        matches = chunked_arrow_udf(
            lambda texts: group_by_text(len(texts), *index.search(texts)),
            _MATCHES_SCHEMA,
        )("text")
    else:
        # Materialise the generated IDs so that they are stable across reads.
        items = materialise_and_clean_shuffle(
            items.withColumn("item", monotonically_increasing_id())
        )
        num_items = items.count()
        df = df.withColumn("row", row_key())
        df = df.join(_find_candidates(df, items, num_items, criteria), "row", "left")
        matches = _match_candidates(num_items, criteria)
    result_df = df.withColumn("matches", once(matches))
    return restore_columns(
        result_df,
        docs,
        contaminated="size(matches) > 0",
        matches="sort_array(matches, false)",
    )


def _find_candidates(
    docs: DataFrame, items: DataFrame, num_items: int, criteria: ContaminationCriteria
) -> DataFrame:
    """Return the candidate ``items`` for each document ``row`` that has any.

    ``stock`` lists the frequencies of shingles in the document or its candidates that occur in multiple items.
    """
    postings = materialise_and_clean_shuffle(
        items.select("item", explode(_hash_shingles(criteria)).alias("shingle"))
        .groupBy("item", "shingle")
        .count()
    )
    shingle_freqs = materialise_and_clean_shuffle(
        postings.groupBy("shingle").agg(count("*").alias("holders"))
    )
    postings = materialise_and_clean_shuffle(
        Crowds.of(shingle_freqs, "shingle", "holders").join(
            postings, shingle_freqs, "shingle", "item"
        )
    )
    bloom_filter = BlockedBloomFilter.of_hashes(shingle_freqs.select("shingle"))
    doc_shingles = materialise_and_clean_shuffle(
        docs.select(
            "row",
            explode(array_distinct(_hash_shingles(criteria, bloom_filter))).alias(
                "shingle"
            ),
        )
    )

    hot_shingles = Crowds.of(doc_shingles, "shingle")
    overlaps = hot_shingles.join(
        doc_shingles,
        _select_rare_shingles(postings, num_items, criteria),
        "shingle",
        "row",
    ).groupBy("row", "item", "needed")
    candidate_pairs = materialise_and_clean_shuffle(
        overlaps.agg(F.sum("weight").alias("weight"))
        .where("weight >= needed")
        .select("row", "item")
    )

    freq_entry = struct("shingle", "holders")
    freqs_by_item = postings.groupBy("item").agg(
        collect_list(when(col("holders") > 1, freq_entry)).alias("stock")
    )
    candidate_items = Crowds.of(candidate_pairs, "item").join(
        candidate_pairs, items.join(freqs_by_item, "item"), "item", "row"
    )
    doc_shingle_freqs = hot_shingles.join(
        doc_shingles.join(candidate_pairs, "row", "left_semi"),
        shingle_freqs.where("holders > 1"),
        "shingle",
        "row",
    )
    combined_df = candidate_items.select(
        "row", struct("item_id", "text").alias("item"), "stock"
    ).unionByName(
        doc_shingle_freqs.select("row", array(freq_entry).alias("stock")),
        allowMissingColumns=True,
    )
    shared_shingles = array_distinct(flatten(collect_set("stock"))).alias("stock")
    return materialise_and_clean_shuffle(
        combined_df.groupBy("row").agg(
            collect_list("item").alias("items"), shared_shingles
        )
    )


def _select_rare_shingles(
    postings: DataFrame, num_items: int, criteria: ContaminationCriteria
) -> DataFrame:
    """Return each item's rarer shingles with their ``weight`` and the minimum total weight ``needed`` to match."""
    weighted_df = postings.withColumn(
        "weight", col("count") * rint(WEIGHT_SCALE * log1p(num_items / col("holders")))
    )
    item_window = Window.partitionBy("item")
    match_threshold = criteria.min_similarity * F.sum("weight").over(item_window)
    is_assumed_present = (
        F.sum("weight").over(item_window.orderBy(desc("holders"), "shingle"))
        <= _ASSUMED_SHARE * match_threshold
    )
    flagged_df = weighted_df.withColumns(
        {"leak": match_threshold, "assumed": is_assumed_present}
    )
    required_weight = floor(
        col("leak") - F.sum(expr("if(assumed, weight, 0)")).over(item_window)
    )
    return (
        flagged_df.withColumn("needed", required_weight)
        .where("NOT assumed")
        .select("shingle", "item", "weight", "needed")
    )


def _hash_shingles(
    criteria: ContaminationCriteria, bloom_filter: BlockedBloomFilter | None = None
) -> Column:
    """Return the shingle hashes of ``text``, keeping only those that pass ``bloom_filter`` if given."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        shingled = ShingledTexts(texts, criteria.shingle_words)
        mask = shingled.has_shingle & (
            True if bloom_filter is None else bloom_filter.may_hold(shingled.shingles)
        )
        return group_by_text(
            len(texts),
            shingled.words.owners()[mask],
            shingled.shingles[mask].view(np.int64),
        )

    return chunked_arrow_udf(hash_batch, "array<long>")("text")


def _match_candidates(num_items: int, criteria: ContaminationCriteria) -> Column:
    """Match each row's ``text`` against its candidate ``items``."""

    def search(texts: pa.Array, items: pa.Array, shared_shingles: pa.Array) -> pa.Array:
        candidate_rows = np.flatnonzero(items.is_valid())
        shingles, item_counts = (
            field.to_numpy() for field in shared_shingles.flatten().flatten()
        )
        shingle_freqs = ShingleFrequencies(
            num_items, shingles.view(np.uint64), item_counts
        )
        candidate_items = pa.Table.from_struct_array(items.flatten())
        unique_items = candidate_items.group_by(
            candidate_items.column_names, use_threads=False
        ).aggregate([])
        index_shards = (
            ItemIndex(unique_items[chunk], criteria, shingle_freqs)
            for chunk in chunk_slices(unique_items["text"].combine_chunks())
        )
        text_indices, matches = zip(
            *[index.search(texts.take(candidate_rows)) for index in index_shards]
        )
        return group_by_text(
            len(texts),
            candidate_rows[np.concatenate(text_indices)],
            pa.concat_arrays(matches),
        )

    return chunked_arrow_udf(search, _MATCHES_SCHEMA)("text", "items", "stock")
