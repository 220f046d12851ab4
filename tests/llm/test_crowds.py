"""Tests that salted joins match plain joins and spread skewed keys evenly across partitions."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from kerbside.llm.crowds import Crowds, join_per_group
from kerbside.llm.mixing import mix_sources
from kerbside.llm.quality_rules import apply_quality_rules
from kerbside.llm.queries import read_table
from kerbside.scale.grouped import MAX_GROUP_ROWS_SETTING
from kerbside.scale.scratch import materialise
from tests.comparing import assert_same_rows

ROWS, TASKS = 30_000, 16


@pytest.fixture
def rows(spark, configure, no_broadcast) -> DataFrame:
    """Build a skewed DataFrame where a third of the rows share a hot key and a sixth have a null key."""
    configure("spark.sql.shuffle.partitions", TASKS)
    configure("spark.sql.adaptive.enabled", "false")
    return spark.range(ROWS).selectExpr(
        "id", "if(id % 3 = 0, 'hot', if(id % 6 = 1, NULL, string(id))) AS key"
    )


@pytest.fixture
def lookup(spark) -> DataFrame:
    return spark.range(1000).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", "id AS value"
    )


def max_partition_rows(df: DataFrame) -> int:
    return max(
        Counter(
            df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
        ).values()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(rows, lookup, how):
    duplicated_lookup = lookup.union(lookup)
    joined_df = Crowds.of(rows, "key").join(rows, duplicated_lookup, "key", "id", how)
    assert Counter(joined_df.collect()) == Counter(
        rows.join(duplicated_lookup, "key", how).collect()
    )


def test_salted_join_spreads_hot_keys_across_partitions(rows, lookup):
    assert max_partition_rows(rows.join(lookup, "key", "left")) > ROWS / 3
    assert (
        max_partition_rows(
            Crowds.of(rows, "key").join(rows, lookup, "key", "id", "left")
        )
        < 2 * ROWS / TASKS
    )


def test_detects_same_hot_keys_from_aggregated_counts(rows):
    hot_keys = Crowds.of(rows, "key")
    counts_df = rows.groupBy("key").count()
    assert len(hot_keys.parts) == 2 and Crowds.of(counts_df, "key", "count") == hot_keys
    assert not Crowds.of(counts_df.limit(0), "key", "count").parts


def test_salted_join_rejects_full_outer_join(rows, lookup):
    with pytest.raises(ValueError, match="full"):
        Crowds({}).join(rows, lookup, "key", "id", "full")


@pytest.mark.parametrize("groups", [5, 5000])
def test_join_per_group_avoids_skew_from_duplicate_rows(spark, rows, configure, groups):
    configure(MAX_GROUP_ROWS_SETTING, 200)
    rows = materialise(
        rows.repartition(TASKS).selectExpr("if(id % 5 = 0, NULL, 'en') AS lang", "key")
    )
    key_expr = "CASE id WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id) END AS key"
    lookup_df = spark.range(groups).selectExpr(
        "explode(array('en', NULL)) AS lang", key_expr, "id AS value"
    )
    values_by_key = {(row.lang, row.key): row.value for row in lookup_df.collect()}

    configure("spark.sql.files.minPartitionNum", TASKS)
    joined_df = join_per_group(rows, lookup_df, ["lang", "key"], rows)
    assert Counter(joined_df.collect()) == Counter(
        (*row, values_by_key.get(tuple(row))) for row in rows.collect()
    )
    assert max_partition_rows(joined_df) < 2 * ROWS / TASKS


@pytest.mark.parametrize(
    ("operator", "finding"),
    [(apply_quality_rules, "kept"), (mix_sources, "shuffle_key")],
)
def test_results_are_unchanged_when_sources_exceed_broadcast_limit(
    spark, sample_dir, configure, monkeypatch, no_broadcast, operator, finding
):
    source_expr = expr(
        "if(doc_id % 3 = 0, NULL, if(doc_id % 3 = 1, source, string(doc_id)))"
    )
    docs = read_table(spark, sample_dir, "documents").withColumn("source", source_expr)
    expected = operator(docs).select("doc_id", finding).collect()
    monkeypatch.setattr("kerbside.llm.crowds.BROADCAST_KEYS", 0)
    configure(MAX_GROUP_ROWS_SETTING, 20)
    assert_same_rows(operator(docs).select("doc_id", finding), expected)
