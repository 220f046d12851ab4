"""Deterministic stratified sampling of whole journeys."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from kerbside.operators.cleaning import journey_reports
from kerbside.operators.journeys import describe_journeys
from kerbside.scale.grouped import SkewAwareGroups
from kerbside.scale.scans import group_size, position
from kerbside.schemas import JOURNEY


def sample_journeys_by_line(
    locations: DataFrame, share: float = 0.1, seed: int = 42
) -> DataFrame:
    """Sample ``share`` of the journeys per operator and line, rounded up, and add a sampling ``weight``.

    Journeys are ranked by a hash of the seed and journey key, so input order and partitioning have no effect.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    keys = ["operator_ref", "line_ref"]
    journeys = describe_journeys(journey_reports(locations), keys).withColumn(
        "lot", xxhash64(lit(seed), JOURNEY)
    )
    ranked = (
        SkewAwareGroups.by(journeys, keys, costly=True)
        .scan(["lot", JOURNEY], place=position(), group_journeys=group_size())
        .rows
    )

    # Use integer arithmetic: floating-point error can push a whole-number product slightly higher, so it rounds up.
    numerator, denominator = (
        Fraction(share).limit_denominator(1_000_000).as_integer_ratio()
    )
    sample_size = f"greatest(1, (group_journeys * {numerator} + {denominator - 1}) DIV {denominator})"
    return ranked.where(f"place <= {sample_size}").selectExpr(
        JOURNEY,
        *keys,
        "group_journeys",
        f"group_journeys / {sample_size} AS weight",
        "num_reports",
    )
