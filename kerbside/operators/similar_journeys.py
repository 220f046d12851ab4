"""Match each journey to a journey from an earlier date with a similar path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, struct

from kerbside.functions.times import utc_date
from kerbside.operators.routes import journey_cells
from kerbside.scale.joins import look_up
from kerbside.scale.scratch import materialise
from kerbside.scale.similarity import (
    candidate_pairs,
    lsh_candidate_pairs,
    score_pairs,
    select_prefix_tokens,
    rank_tokens_by_rarity,
)
from kerbside.schemas import DEPARTURE, JOURNEY


def similar_journeys(
    locations: DataFrame,
    search_threshold: float = 0.7,
    min_similarity: float = 0.5,
    tolerance: float = 0.09,
) -> DataFrame:
    """Match journeys to earlier ones by the Jaccard similarity of their grid cells.

    A journey whose best possible match scores at least ``search_threshold`` is guaranteed a match within
    ``tolerance`` of that score. Any weaker matches found are kept if they score at least ``min_similarity``.

    Journeys with identical cells are deduplicated into one path before the search. Each path uses the key
    and date of its earliest journey, and its journeys on later dates are matched directly to that one.
    """
    tracks = journey_cells(locations, skip_zero=True).where("size(cells) > 0")
    journeys = materialise(
        tracks.select(
            JOURNEY, utc_date(DEPARTURE).alias("departs"), col("cells").alias("tokens")
        )
    )
    earliest = expr(f"min(struct(departs AS day, {JOURNEY} AS id)) AS earliest")
    paths = materialise(
        journeys.groupBy("tokens").agg(earliest).select("earliest.*", "tokens")
    )

    lsh_matches = materialise(
        _select_best_matches(
            score_pairs(lsh_candidate_pairs(paths, "day").where("is_lower"), paths)
        )
    )
    refined_matches = score_pairs(
        _find_better_matches(paths, lsh_matches, search_threshold, tolerance), paths
    )
    matches = _select_best_matches(
        lsh_matches.union(refined_matches.select(*lsh_matches.columns))
    ).withColumnRenamed("id_a", "id")

    matched = journeys.join(paths.join(matches, "id", "left"), "tokens").selectExpr(
        JOURNEY,
        "if(day < departs, id, id_b) AS matched_journey",
        "if(day < departs, 1D, similarity) AS similarity",
    )
    return matched.where(col("similarity") >= min_similarity)


def _find_better_matches(
    paths: DataFrame, lsh_matches: DataFrame, search_threshold: float, tolerance: float
) -> DataFrame:
    """Run an exact search for candidate pairs that could beat ``lsh_matches`` by more than ``tolerance``.

    Uses prefix filtering: the higher a path's required similarity, the fewer cells it has to probe. Most paths are
    pruned because they require more than ``size / (size + 1)``, the upper bound for any non-identical path.
    """
    cells = rank_tokens_by_rarity(paths)
    ranked = cells.join(paths.select("id", "day"), "id")
    required_similarity = greatest(col("similarity") + tolerance, lit(search_threshold))
    query_tokens = (
        ranked.join(lsh_matches.selectExpr("id_a AS id", "similarity"), "id", "left")
        .select(*ranked.columns, required_similarity.alias("needed"))
        .where("needed <= size / (size + 1)")
    )
    index_tokens = select_prefix_tokens(ranked, search_threshold)
    token_first_seen = index_tokens.groupBy("token").agg(
        F.min("day").alias("first_offered")
    )
    probe_tokens = look_up(
        select_prefix_tokens(query_tokens, col("needed")),
        token_first_seen,
        "token",
        cells,
    ).where("first_offered < day")
    return candidate_pairs(probe_tokens, index_tokens, col("needed_a"), "day_b < day_a")


def _select_best_matches(scored_pairs: DataFrame) -> DataFrame:
    return (
        scored_pairs.groupBy("id_a")
        .agg(F.max(struct("similarity", "id_b")).alias("best"))
        .select("id_a", "best.*")
    )
