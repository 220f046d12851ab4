"""Tests for skew handling, graph and set similarity primitives against brute-force reference implementations."""

from itertools import combinations, product
from math import inf
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from kerbside.scale import joins, scans
from kerbside.scale.geometric_median import geometric_medians
from kerbside.scale.graphs import connected_components, extend_paths, shortest_paths
from kerbside.scale.grouped import (
    MAX_GROUP_ROWS_SETTING,
    CHUNK_ID,
    SkewAwareGroups,
    Quantile,
    split_into_chunks,
    median,
)
from kerbside.scale.similarity import (
    lsh_candidate_pairs,
    score_pairs,
    similar_pairs,
    similarity_clusters,
)
from tests.brute_force import (
    components,
    shortest_path_costs,
    min_mean_distance,
    jaccard_similarity,
)
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def groups() -> dict[str | None, list[int | None]]:
    rng = Random(0)
    mixed = [rng.choice([None, None, 3, rng.randrange(-50, 50)]) for _ in range(300)]
    return {
        "mixed": mixed,
        None: [7] + [None] * 250,
        "all null": [None] * 40,
        "few": [2, 1],
        "single": [5],
    }


@pytest.fixture
def grouped(spark, groups, any_task_size) -> SkewAwareGroups:
    rows = [
        (key, n, value)
        for key, values in groups.items()
        for n, value in enumerate(values)
    ]
    return SkewAwareGroups.by(
        spark.createDataFrame(
            Random(0).sample(rows, len(rows)), "key STRING, n INT, value INT"
        ),
        ["key"],
    )


def test_scans(grouped, groups):
    actual = grouped.scan(
        ["n"],
        place=scans.position(),
        size=scans.group_size(),
        before=scans.lag("n"),
        after=scans.lead("n"),
        known=scans.last_non_null_before("value"),
        running=scans.sum_before("value"),
        record=scans.max_before("value"),
        first=scans.group_first("value"),
        top=scans.group_max("value"),
    )
    expected = []
    for key, values in groups.items():
        for n, value in enumerate(values):
            preceding = [previous for previous in values[:n] if previous is not None]
            lag_lead = n - 1 if n else None, n + 1 if n + 1 < len(values) else None
            running_aggs = (
                preceding[-1] if preceding else None,
                sum(preceding),
                max(preceding, default=None),
            )
            group_aggs = values[0], max(set(values) - {None}, default=None)
            expected.append(
                (
                    key,
                    n,
                    value,
                    n + 1,
                    len(values),
                    *lag_lead,
                    *running_aggs,
                    *group_aggs,
                )
            )
    assert_same_rows(actual.rows, expected)


def test_quantiles(grouped, groups):
    actual = grouped.aggregate(
        rows="count(*)",
        mid_n=median("n"),
        **{f"p{p}": Quantile("value", p / 100) for p in (0, 37, 100)},
    )
    expected = []
    for key, values in groups.items():
        non_null_values = [value for value in values if value is not None]
        quantiles = (
            np.quantile(non_null_values, [0, 0.37, 1]).tolist()
            if non_null_values
            else [None] * 3
        )
        expected.append((key, len(values), (len(values) - 1) / 2, *quantiles))
    assert_same_rows(actual, expected)


def test_only_oversized_group_is_split_into_balanced_chunks(spark, configure):
    configure(MAX_GROUP_ROWS_SETTING, 5000)
    split = SkewAwareGroups.by(
        spark.range(90_000).withColumn("key", expr("if(id % 3 = 0, -1, id % 100)")),
        ["key"],
    )
    assert_same_rows(split.large[0].groupBy("key").count(), [(-1, 30_000)])
    sizes = [
        row["count"]
        for row in split_into_chunks(split.large[0], ["key", "id"])
        .groupBy(CHUNK_ID)
        .count()
        .collect()
    ]
    assert len(sizes) == 4 and max(sizes) < 10_000


def test_salted_join_returns_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "BLOCK_ROWS", 7)
    left, right = (
        spark.range(60).selectExpr(f"id AS {side}", "least(id, 5) AS key")
        for side in "ab"
    )
    assert_same_rows(
        joins.salted_join(left, right, ["key"], "a"), left.join(right, "key")
    )


@pytest.fixture
def shuffled_joins(configure):
    """Disable automatic broadcast joins and AQE, and treat groups of over 1,000 rows as oversized."""
    configure(MAX_GROUP_ROWS_SETTING, 1000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")


def get_max_partition_rows(df) -> int:
    return np.bincount(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_numpy()
    ).max()


@pytest.mark.parametrize("broadcast_keys", [1, 10])
def test_hot_key_lookup_avoids_partition_skew(
    spark, shuffled_joins, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", broadcast_keys)
    df = spark.range(24_000).selectExpr(
        "int(if(id % 2 = 0, 0, if(id % 12 = 1, NULL, id))) AS key"
    )
    lookup_df = spark.range(500).selectExpr("id AS key", "id + 1 AS value")
    actual = joins.look_up(df, lookup_df, "key")
    baseline = df.join(lookup_df, "key", "left")
    assert_same_rows(actual, baseline)
    assert (
        get_max_partition_rows(actual) < 6000
        and get_max_partition_rows(baseline) > 12_000
    )


def test_group_aggregates_match_window_functions_without_partition_skew(
    spark, shuffled_joins
):
    df = spark.range(24_000).selectExpr(
        "id", "nullif(id % 2 * id % 99, 7) AS key", "string(id % 2) AS kind"
    )
    actual = joins.with_group_aggregates(
        df, ["key", "kind"], first="min(id)", size="count(*)"
    )
    window_exprs = [
        f"{agg_expr} OVER (PARTITION BY key, kind)"
        for agg_expr in ("min(id)", "count(*)")
    ]
    assert_same_rows(
        actual,
        df.dropna()
        .selectExpr("key", "kind", "id", *window_exprs)
        .toDF(*actual.columns),
    )
    assert get_max_partition_rows(actual) < 6000


@pytest.mark.parametrize("broadcast_keys", [1, 10])
def test_salted_join_is_complete_for_any_number_of_hot_keys(
    spark, shuffled_joins, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(joins, "BLOCK_ROWS", 100)
    left = spark.range(12_000).selectExpr("id AS a", "if(id % 2 = 0, 0, id % 5) AS key")
    right = spark.range(8).selectExpr("id AS b", "id % 4 AS key")
    assert_same_rows(
        joins.salted_join(left, right, ["key"], "a"), left.join(right, "key")
    )


def test_candidate_pairs_sharing_one_set_are_scored_across_partitions(
    spark, shuffled_joins, monkeypatch
):
    monkeypatch.setattr(joins, "BLOCK_ROWS", 100)
    sets_df = spark.range(6000).selectExpr(
        "id", "array(-1L, -2L, -3L, id) AS tokens", "id DIV 2 AS day"
    )
    scored_df = score_pairs(
        lsh_candidate_pairs(sets_df, "day").where("id_b = 0"), sets_df
    )
    assert_same_rows(
        scored_df.select("id_a", "id_b", "is_lower", "similarity"),
        [(n, 0, n > 1, 0.6) for n in range(1, 6000)],
    )
    assert get_max_partition_rows(scored_df) < 3000


def test_labelling_large_component_avoids_partition_skew(spark, shuffled_joins):
    nodes = spark.range(24_000).selectExpr("if(id % 2 = 0, 5, id) AS node")
    labelled_df = connected_components(
        nodes, spark.createDataFrame([(5, 3)], "a LONG, b LONG")
    )
    assert (
        labelled_df.where("component = 3").count() == 12_002
        and get_max_partition_rows(labelled_df) < 6000
    )


def test_join_different_owners_excludes_same_owner_pairs(spark):
    df = spark.range(200_000).selectExpr("id", "0 AS key", "least(id, 2) AS owner")
    left, right = (df.withColumnRenamed("id", side) for side in "ab")
    pairs = joins.join_different_owners(left, right, ["key"], "a")
    expected_pair_count = 2 * (2 * 199_998 + 1)
    assert_same_rows(
        pairs.selectExpr("count(*)", "count(DISTINCT a, b)"),
        [(expected_pair_count,) * 2],
    )


def test_connected_components_with_long_chain_hub_and_isolated_nodes(
    spark, any_task_size
):
    rng = Random(0)
    chain = rng.sample(range(400), 400)
    edges = list(zip(chain, chain[1:])) + [(599, node) for node in range(400, 600)]
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(90)]
    actual = connected_components(
        spark.range(810).toDF("node"), spark.createDataFrame(edges, "a LONG, b LONG")
    )
    assert_same_rows(actual, components(range(810), edges).items())


@pytest.mark.parametrize("shape", ["chain with dear shortcuts", "dense"])
def test_shortest_paths(spark, shape):
    rng = Random(0)
    if shape == "dense":
        costs = {
            (a, b): rng.choice([0.1, 0.2, 0.3, 5.0])
            for a, b in product(range(30), repeat=2)
            if a != b and rng.random() < 0.4
        }
    else:
        costs = {(n, n + 1): 0.1 for n in range(40)} | {
            (0, 40): 9.0,
            (5, 15): 1.0,
            (30, 2): 0.5,
        }
    edges = spark.createDataFrame(
        [(*pair, cost) for pair, cost in costs.items()],
        "source INT, target INT, cost DOUBLE",
    )
    assert_same_rows(
        shortest_paths(edges),
        [
            (*pair, cost)
            for pair, cost in shortest_path_costs(costs).items()
            if cost < inf
        ],
    )


@pytest.fixture(scope="module")
def token_sets() -> list[set[int]]:
    rng = Random(0)
    sets = [{-1}, {-1, 0}, set(range(100, 107)), set(range(100, 110))]
    for _ in range(150):
        start = rng.randrange(40)
        sets.append(
            {-1}
            | {
                token
                for token in range(start, start + rng.randrange(3, 14))
                if rng.random() < 0.85
            }
        )
    return sets


def create_token_sets_df(spark, token_sets):
    return spark.createDataFrame(
        [(n, sorted(tokens), n % 3) for n, tokens in enumerate(token_sets)],
        "id INT, tokens ARRAY<INT>, weight INT",
    )


def find_similar_pairs(token_sets, threshold: float) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(range(len(token_sets)), 2)
        if jaccard_similarity(token_sets[a], token_sets[b]) >= threshold
    ]


@pytest.mark.parametrize("threshold", [0.2, 0.7])
def test_similar_pairs_match_brute_force(spark, token_sets, threshold, any_task_size):
    actual = similar_pairs(
        create_token_sets_df(spark, token_sets), threshold
    ).selectExpr("least(id_a, id_b)", "greatest(id_a, id_b)")
    assert_same_rows(actual, find_similar_pairs(token_sets, threshold))


def test_clusters_match_connected_components_of_similar_pairs(
    spark, token_sets, any_task_size
):
    expected = components(range(len(token_sets)), find_similar_pairs(token_sets, 0.7))
    assert_same_rows(
        similarity_clusters(create_token_sets_df(spark, token_sets), 0.7).select(
            "id", "cluster"
        ),
        expected.items(),
    )


POINT_CLOUDS = {
    "one point": [(3.0, 4.0)],
    "on a line": [(0.0, 0.0), (1e3, 1e3), (1e3, 1e3), (5e6, 5e6), (6e6, 6e6)],
    "majority on one point": [(10.0, 10.0)] * 3 + [(500.0, 0.0), (0.0, 900.0)],
    "two far, nearly equal places": [(n % 7, n % 5) for n in range(101)]
    + [(4e4 + n % 3, 3e4) for n in range(100)],
    "scattered": [(n * 37 % 11 / 4, n * n % 13 / 4) for n in range(40)],
}


def assert_geometric_medians(spark, names: list[str]) -> None:
    rows = [(name, float(x), float(y)) for name in names for x, y in POINT_CLOUDS[name]]
    medians = geometric_medians(
        spark.createDataFrame(rows, "name STRING, x DOUBLE, y DOUBLE"), ["name"], 0.1
    ).collect()
    assert len(medians) == len(names)
    for name, x, y in medians:
        points = np.array(POINT_CLOUDS[name], float)
        assert np.hypot(*(points - (x, y)).T).mean() <= min_mean_distance(points) + 0.1


def test_geometric_medians(spark):
    assert_geometric_medians(spark, list(POINT_CLOUDS))


def test_geometric_median_of_oversized_group(spark, tiny_tasks):
    assert_geometric_medians(
        spark, ["two far, nearly equal places", "scattered", "one point"]
    )


def test_geometric_median_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("kerbside.scale.geometric_median._MAX_STEPS", 2)
    points = spark.range(9).selectExpr(
        "0 AS key", "double(id * id) AS x", "double(id % 4) AS y"
    )
    with pytest.raises(Exception, match="did not settle"):
        geometric_medians(points, ["key"], 1e-6).collect()


def test_paths_through_hub_are_balanced_across_partitions(spark):
    spokes = spark.range(1, 1001, numPartitions=1)
    edges = spokes.selectExpr(
        "stack(2, id, 0L, 0L, id) AS (source, target)", "1D AS cost", "1 AS hops"
    )
    row_counts = [
        row["count"]
        for row in extend_paths(edges, edges)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert len(row_counts) == 4 and max(row_counts) < 1.4 * sum(row_counts) / 4
    assert shortest_paths(edges).count() == 1_001_000
