"""Queries that run the text operators with production settings on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). Queries that tokenise also accept ``tokenizers``, the directory
of tokenizer files, which defaults to the TOKENIZER_DIR environment variable.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    get,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from kerbside.llm.decontamination import find_contamination
from kerbside.llm.encoders import Encoder, resolve_tokenizer_path
from kerbside.llm.html_extraction import extract_main_text
from kerbside.llm.language_model import train_language_model
from kerbside.llm.mixing import mix_sources
from kerbside.llm.near_dedup import SimilarityConfig, group_near_duplicates
from kerbside.llm.pii import find_personal_data
from kerbside.llm.pii_labelers import BASE_KINDS
from kerbside.llm.quality_ranker import fit_to_labels
from kerbside.llm.quality_rules import evaluate_quality
from kerbside.llm.substring_dedup import remove_repeated_passages
from kerbside.llm.token_alignment import SIZE_COLUMNS, align_tokens, count_links
from kerbside.llm.token_counts import count_tokens
from kerbside.llm.words import WHITE_SPACE
from kerbside.scale.frames import repartition_small_input

RANKER_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
ALIGNED_TOKENIZERS = ["byte_bpe_50k.json", "piece_bpe_32k.model"]
COUNTED_TOKENIZER = "word_bpe_49k.json"

_HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(num_folds: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to the held-out fold. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(_HELD_OUT_FOLD)


def _read_documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return repartition_small_input(
        read_table(spark, folder, "documents").select("doc_id", "text", *columns)
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate 20-word windows and return each document's word counts and a digest of its remaining words."""
    deduped_df = remove_repeated_passages(_read_documents(spark, folder), window=20)
    # Single spaces are already normalised, and skipping them avoids one replacement per word.
    whitespace_pattern = rf"[{WHITE_SPACE}](?:[{WHITE_SPACE}]+|(?<!\x20))"
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), whitespace_pattern, " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = rf"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^{WHITE_SPACE}]+') AS words FROM documents),
windows AS (
    SELECT DISTINCT doc_id, start, array_to_string(words[start:start + 19], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - 18)) AS start FROM split WHERE doc_id IS NOT NULL)
),
repeats AS (SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, start) > 1),
covered AS (
    SELECT doc_id, list(DISTINCT place) AS places
    FROM (SELECT doc_id, unnest(range(start, start + 20)) AS place FROM repeats) GROUP BY doc_id
),
cut AS (
    SELECT doc_id, words, list_filter(words, lambda word, place: NOT list_contains(coalesce(places, []), place)) AS kept
    FROM split LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, len(words) AS n_words, len(words) - len(kept) AS n_removed,
    sha256(coalesce(array_to_string(kept, ' '), '')) AS kept_sha256
FROM cut
"""


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items and best match."""
    matches_df = find_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    best_match_df = matches_df.withColumn("best", get("matches", 0))
    return best_match_df.select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        "best.*",
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and whether it was extracted using the site's template."""
    pages = repartition_small_input(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    )
    return extract_main_text(pages).select(
        "page_id", "url", "text", "n_chars", "templated"
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text metrics and whether it meets the thresholds for its language and source."""
    evaluated_df = evaluate_quality(_read_documents(spark, folder, "lang", "source"))
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated_df.select(
        "doc_id",
        *metrics,
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on three quarters of the labels and return each document's quality score and predicted label."""
    docs = _read_documents(spark, folder)
    ranker = fit_to_labels(
        docs, read_table(spark, folder, "labels").where(~held_out(RANKER_FOLDS))
    )
    predicted = col("accepted").cast("int").alias("predicted")
    return ranker.score(docs).select(
        "doc_id", held_out(RANKER_FOLDS).alias("held_out"), "score", predicted
    )


def language_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under neural and count-based models trained on six of seven folds."""
    docs = _read_documents(spark, folder).withColumn(
        "held_out", held_out(LANGUAGE_MODEL_FOLDS)
    )
    model = train_language_model(docs.where("NOT held_out"))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    count_columns = ["n_tokens", "n_known", train_tokens]
    return model.score(docs).select(
        "doc_id", "held_out", *count_columns, "base_score", "score", "perplexity"
    )


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity of three-word shingles and flag each cluster's representative."""
    clustered_df = group_near_duplicates(
        _read_documents(spark, folder),
        SimilarityConfig(shingle_words=3, min_percent=85),
    )
    return clustered_df.select("doc_id", "n_shingles", "component_id", "kept")


NEAR_DEDUP_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id,
        regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^{WHITE_SPACE}]+') AS w
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(w[start:start + 2], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(w) - 1, 2))) AS start FROM split WHERE len(w) > 0)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents
JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
"""


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those detected by rules alone."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    count_columns = [
        expr(
            f"bigint(size(filter(spans, span -> span.kind = '{kind.name}'))) AS n_{kind.name}"
        )
        for kind in BASE_KINDS
    ]
    digest = sha2(format_spans(F.filter("spans", lambda span: span.base)), 256).alias(
        "base_sha256"
    )
    pii_df = find_personal_data(_read_documents(spark, folder))
    return pii_df.select(
        "doc_id", *count_columns, digest, format_spans(col("spans")).alias("spans")
    )


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Sample one shuffled epoch of documents, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, folder, "documents"), temperature=2.0)


def token_alignment(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and report how frequent their links are."""
    encoder_a, encoder_b = (
        Encoder.load(resolve_tokenizer_path(name, tokenizers))
        for name in ALIGNED_TOKENIZERS
    )
    docs = _read_documents(spark, folder)
    aligned_df = align_tokens(
        docs,
        encoder_a,
        encoder_b,
        [*SIZE_COLUMNS, "groups"],
        count_links(docs, encoder_a, encoder_b),
    )
    digest = "if(groups = '', '', sha2(groups, 256)) AS groups_sha256"
    return aligned_df.selectExpr("doc_id", *SIZE_COLUMNS, "n_best", "count_sum", digest)


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds a 2,048-token context window."""
    counts_df = count_tokens(
        _read_documents(spark, folder),
        resolve_tokenizer_path(COUNTED_TOKENIZER, tokenizers),
        max_tokens=2048,
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")
