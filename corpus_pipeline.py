"""Build a shuffled training mix from raw documents. See ``kerbside.llm.stages`` for each stage's edge cases."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.llm import stages
from kerbside.llm.frames import materialise_and_clean_shuffle
from kerbside.llm.queries import read_table

STAGES = [
    ("quality_classifier", stages.keep_good_quality),
    ("near_dedup", stages.keep_one_of_each_group),
    ("benchmark_decontamination", stages.drop_benchmark_leaks),
    ("personal_data", stages.redact),
    ("source_mixing", stages.mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs
