"""Pipeline stages from raw documents to a training mix. Each takes a session, documents and the input tables' folder.

Every stage but the last returns exactly the ``DOCUMENT_SCHEMA`` columns, so any extra columns are dropped. Empty
input gives empty output. Nulls in ``doc_id``, ``lang``, ``source`` and ``n_chars`` never cause a row to be dropped.
Texts of any length are evaluated and passed on without truncation. Duplicate rows are treated identically, except
that near-duplicate removal keeps only one of them. Documents tied at the classifier's threshold all pass.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from kerbside.llm.decontamination import find_contamination
from kerbside.llm.frames import select_and_cast
from kerbside.llm.mixing import mix_sources
from kerbside.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from kerbside.llm.pii import redact_personal_data
from kerbside.llm.quality_ranker import fit_to_labels
from kerbside.llm.queries import RANKER_FOLDS, held_out, read_table
from kerbside.scale.frames import repartition_small_input

DOCUMENT_SCHEMA = {
    "doc_id": "long",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "long",
}


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents the quality classifier rejects, including those with no words. Held-out labels are not used."""
    docs = _prepare_documents(docs)
    ranker = fit_to_labels(
        docs, read_table(spark, folder, "labels").where(~held_out(RANKER_FOLDS))
    )
    return ranker.score(docs).where("accepted").select(*DOCUMENT_SCHEMA)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity of five-word shingles.

    Keeps one row per cluster, with the lowest ``doc_id``. Empty texts are all kept.
    """
    return drop_near_duplicates(
        _prepare_documents(docs), SimilarityConfig(shingle_words=5, min_percent=80)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    matches_df = find_contamination(
        _prepare_documents(docs), read_table(spark, folder, "benchmark")
    )
    return matches_df.where("NOT contaminated").select(*DOCUMENT_SCHEMA)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` (null for null text). No rows are dropped."""
    return redact_personal_data(_prepare_documents(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(select_and_cast(docs, **DOCUMENT_SCHEMA), temperature=2.0)


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return repartition_small_input(select_and_cast(docs, **DOCUMENT_SCHEMA))
