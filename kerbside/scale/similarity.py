"""Jaccard similarity between sets of tokens, without comparing all pairs.

A set is a row with a unique ``id`` and an array of distinct ``tokens``. Candidates are generated in two ways.

``lsh_candidate_pairs`` uses locality-sensitive hashing (LSH). It pairs each set with one other set per hash
bucket, at linear cost, and may miss pairs. ``candidate_pairs`` uses prefix filtering, which is exact. With
tokens ordered by ascending frequency, two sets can only be similar if their prefixes share a token (Xiao,
Wang, Lin and Yu, 2008), so sets are joined on prefix tokens only. When many sets are similar, running LSH
first removes most of the work from the exact search.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_intersect, col, explode, expr, posexplode, size

from kerbside.scale.frames import alias_columns
from kerbside.scale.graphs import connected_components
from kerbside.scale.grouped import fits_in_one_task
from kerbside.scale.joins import CommonKeys, salted_join, with_group_aggregates
from kerbside.scale.scratch import materialise

# Floating-point tolerance, so that a bound such as 0.7 * 10 cannot round to just above its exact integer value.
_EPSILON = 1e-9

# MinHash values per band. Narrow bands find loose matches in sparse data; wide bands find close matches in dense data.
_BAND_WIDTHS = (2, 3, 4, 4, 6, 6, 9, 14)


def lsh_candidate_pairs(
    sets: DataFrame, rank_expr: str, blocking_keys: Sequence[str] = ()
) -> DataFrame:
    """Pair each set ``id_a`` with ``id_b``, the set with the lowest ``rank_expr`` value, in each of its buckets.

    Sets share a bucket if they match on a MinHash band, or are equal after removing at most one token from each.
    ``is_lower`` is false when the two ranks tie.
    """
    set_hash = "aggregate(tokens, 0L, (so_far, token) -> so_far ^ xxhash64(token))"
    min_hash = "array_min(transform(tokens, token -> xxhash64(token, band, seed)))"
    bands = f"transform(array{_BAND_WIDTHS}, (n, band) -> xxhash64(transform(sequence(1, n), seed -> {min_hash})))"
    buckets = f"concat({bands}, array(whole), transform(tokens, token -> whole ^ xxhash64(token)))"
    hashed = sets.withColumn("whole", expr(set_hash))
    bucketed = hashed.selectExpr(
        "id",
        *blocking_keys,
        f"{rank_expr} AS rank",
        f"explode_outer({buckets}) AS bucket",
    )
    paired = with_group_aggregates(
        bucketed, ["bucket", *blocking_keys], leader="min(struct(rank, id))"
    ).where("id != leader.id")
    return paired.selectExpr(
        "id AS id_a", "leader.id AS id_b", "leader.rank < rank AS is_lower"
    ).distinct()


def rank_tokens_by_rarity(
    sets: DataFrame, blocking_keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per set and ``token``, with its 0-based ``place`` by ascending frequency within ``blocking_keys``.

    Each row also has the set's ``size`` and its bitmap signature ``bits``, in which each token flips one bit.
    """
    exploded = sets.select("id", *blocking_keys, explode("tokens").alias("token"))
    with_frequency = with_group_aggregates(
        exploded, [*blocking_keys, "token"], count="count(*)"
    )
    set_aggs = {
        "size": "count(*)",
        "bits": "bit_xor(shiftleft(1L, hash(token) & 63))",
        "tokens": "sort_array(collect_list(struct(count, token))).token",
    }
    ordered = with_frequency.groupBy("id", *blocking_keys).agg(*alias_columns(set_aggs))
    return materialise(
        ordered.select(
            "id",
            *blocking_keys,
            "size",
            "bits",
            posexplode("tokens").alias("place", "token"),
        )
    )


def select_prefix_tokens(
    ranked: DataFrame, min_overlap_ratio: Column | float
) -> DataFrame:
    """Select each set's prefix. Any set containing ``min_overlap_ratio`` of its tokens must contain a prefix token."""
    return ranked.where(
        col("size") - col("place") >= col("size") * min_overlap_ratio - _EPSILON
    )


def candidate_pairs(
    a: DataFrame,
    b: DataFrame,
    threshold: Column | float,
    condition: str,
    blocking_keys: Sequence[str] = (),
) -> DataFrame:
    """Join two prefix tables on token and return the pairs ``id_a``, ``id_b`` that could reach ``threshold``.

    ``threshold`` and ``condition`` may use the columns of either table, suffixed ``_a`` or ``_b``.
    """
    keys = ["token", *blocking_keys]
    joined = salted_join(
        _add_column_suffix(a, "a", keys), _add_column_suffix(b, "b", keys), keys, "id_a"
    )
    # Overlap is bounded by the tokens from the first match onwards, and each differing bit implies an unshared token.
    hamming_distance = "bit_count(bits_a ^ bits_b)"
    max_overlap = f"least(size_a - place_a, size_b - place_b, (size_a + size_b - {hamming_distance}) DIV 2)"
    can_meet_threshold = (
        expr(f"{max_overlap} / (size_a + size_b - {max_overlap})")
        >= threshold - _EPSILON
    )
    return (
        joined.where(can_meet_threshold)
        .where(condition)
        .select("id_a", "id_b")
        .distinct()
    )


def _add_column_suffix(
    df: DataFrame, suffix: str, keys: Sequence[str] = ()
) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in df.columns if name not in keys}
    )


def score_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``size_a``, ``size_b``, the overlap ``shared`` and the exact Jaccard ``similarity`` to pairs of set ids.

    Large inputs use salted joins, because one set, such as a large bucket's representative, may be in many pairs.
    """
    sets_with_size = sets.selectExpr("id", "tokens", "size(tokens) AS size")
    a = _add_column_suffix(sets_with_size, "a")
    b = _add_column_suffix(sets_with_size, "b")
    if fits_in_one_task(sets):
        joined = pairs.join(a, "id_a").join(b, "id_b")
    else:
        joined = salted_join(
            salted_join(materialise(pairs), a, ["id_a"], "id_b"), b, ["id_b"], "id_a"
        )
    return (
        joined.withColumn("shared", size(array_intersect("tokens_a", "tokens_b")))
        .withColumn("similarity", expr("shared / (size_a + size_b - shared)"))
        .drop("tokens_a", "tokens_b")
    )


def similar_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return every unordered pair of sets whose similarity is at least ``threshold``, with its score."""
    ranked = rank_tokens_by_rarity(sets)
    # The smaller set of a pair needs a higher overlap ratio, so a shorter prefix is sufficient.
    short_prefixes = select_prefix_tokens(ranked, 2 * threshold / (1 + threshold))
    long_prefixes = select_prefix_tokens(ranked, threshold)
    pairs = candidate_pairs(
        short_prefixes,
        long_prefixes,
        threshold,
        "size_a < size_b OR (size_a = size_b AND id_a < id_b)",
    )
    return score_pairs(pairs, sets).where(col("similarity") >= threshold)


def similarity_clusters(
    sets: DataFrame, threshold: float, blocking_keys: Sequence[str] = ()
) -> DataFrame:
    """Add each set's single-linkage ``cluster``: the smallest id transitively similar to it within ``blocking_keys``.

    Nearly all pairs within a cluster may be similar, so they are not enumerated. LSH, which favours sets
    with a high ``weight``, builds most of each cluster. The exact search then only considers pairs that
    are still in different components.
    """

    def build_edges(pairs: DataFrame) -> DataFrame:
        return (
            score_pairs(pairs, sets)
            .where(col("similarity") >= threshold)
            .select("id_a", "id_b")
        )

    lsh_edges = build_edges(lsh_candidate_pairs(sets, "-weight", blocking_keys)).toDF(
        "a", "b"
    )
    components = materialise(
        connected_components(sets.selectExpr("id AS node"), lsh_edges).toDF(
            "id", "part"
        )
    )

    prefixes = select_prefix_tokens(
        rank_tokens_by_rarity(sets, blocking_keys), threshold
    ).join(components, "id")
    cross_component_edges = (
        build_edges(_cross_component_pairs(prefixes, threshold, blocking_keys))
        .join(components.toDF("id_a", "a"), "id_a")
        .join(components.toDF("id_b", "b"), "id_b")
    )
    clusters = connected_components(
        components.toDF("id", "node"), cross_component_edges
    )
    return sets.join(clusters.selectExpr("id", "component AS cluster"), "id")


def _cross_component_pairs(
    prefixes: DataFrame, threshold: float, blocking_keys: Sequence[str]
) -> DataFrame:
    """Return candidate pairs across components. Each token's largest component is only on the right side of the join."""
    keys = ["token", *blocking_keys]
    component_counts = prefixes.groupBy(*keys, "part").count()
    token_aggs = {
        "largest": "max(struct(count, part)).part",
        "parts": "count(*)",
        "entries": "sum(count)",
    }
    shared_tokens = materialise(
        component_counts.groupBy(*keys)
        .agg(*alias_columns(token_aggs))
        .where("parts > 1")
    )
    shared_prefixes = CommonKeys.counted(shared_tokens, keys, "entries").join(
        prefixes, shared_tokens
    )
    shared_prefixes = materialise(
        shared_prefixes.selectExpr(*prefixes.columns, "part = largest AS waits")
    )
    return candidate_pairs(
        shared_prefixes.where("NOT waits"),
        shared_prefixes,
        threshold,
        "waits_b OR part_a < part_b",
        blocking_keys,
    )
