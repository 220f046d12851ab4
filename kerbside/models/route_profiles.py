"""Time-of-day speed profiles and weekly running time trends for routes."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from kerbside.functions.times import (
    WEEK,
    as_utc,
    is_weekend,
    traffic_period,
    seconds_between,
)
from kerbside.operators.service import MIN_SEGMENTS
from kerbside.scale.frames import alias_columns
from kerbside.scale.grouped import SkewAwareGroups, median
from kerbside.scale.scratch import materialise
from kerbside.schemas import ROUTE

PERIODS = ["morning", "midday", "evening", "off_hours"]

_ROUTES_PER_TASK = 50_000


def route_speed_profiles(summaries: DataFrame) -> DataFrame:
    """Return each route's median speed per period divided by its all-day median, or 1 for periods with no data."""
    speeds = summaries.dropna(subset=ROUTE).where(
        f"num_points >= {MIN_SEGMENTS} AND speed_med_mph > 0"
    )
    speeds_by_period = speeds.withColumns(
        {
            period: when(traffic_period("hour") == period, col("speed_med_mph"))
            for period in PERIODS
        }
    )
    medians = SkewAwareGroups.by(speeds_by_period, ROUTE).aggregate(
        all_day=median("speed_med_mph"),
        **{period: median(period) for period in PERIODS},
    )
    return medians.select(
        *ROUTE,
        *alias_columns(
            {period: f"coalesce({period} / all_day, 1D)" for period in PERIODS}
        ),
    )


def cluster_route_profiles(
    summaries: DataFrame,
    num_clusters: int = 4,
    num_runs: int = 3,
    max_iterations: int = 1000,
) -> DataFrame:
    """Cluster routes by speed profile, keeping the lowest-cost model from ``num_runs`` k-means runs.

    Raises ``ArithmeticError`` if a run has not converged after ``max_iterations``.
    """
    profiles = materialise(route_speed_profiles(summaries))
    if not (num_routes := profiles.count()):
        return profiles.withColumn("cluster", lit(0))
    # Initial centroids are sampled by row position, so partitioning and sort order must depend only on the routes.
    partitioned = profiles.repartition(
        1 + num_routes // _ROUTES_PER_TASK, *ROUTE
    ).sortWithinPartitions(*ROUTE)
    features_df = partitioned.withColumn("features", array_to_vector(array(*PERIODS)))
    k_means = KMeans(
        k=num_clusters, maxIter=max_iterations + 1, tol=1e-6, predictionCol="cluster"
    )
    models = [k_means.setSeed(seed).fit(features_df) for seed in range(num_runs)]
    if any(model.summary.numIter > max_iterations for model in models):
        raise ArithmeticError(f"k-means did not settle in {max_iterations} iterations")
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def fit_runtime_trends(
    summaries: DataFrame, epoch: date, min_journeys: int = 10
) -> DataFrame:
    """Fit a per-route least-squares regression of running minutes on weeks since ``epoch`` and a weekday peak flag.

    Peak and off-peak journeys have separate intercepts and a shared slope. The slope is derived from each
    group's sums of squares, so a single mergeable aggregation fits all routes.
    """
    trips = summaries.dropna(subset=[*ROUTE, "time_total_hrs"]).select(
        *ROUTE,
        (~is_weekend("hour") & traffic_period("hour").isin("morning", "evening")).alias(
            "peak"
        ),
        (seconds_between(lit(as_utc(epoch)), "hour") / WEEK).alias("weeks"),
        (col("time_total_hrs") * 60).alias("minutes"),
    )
    moments = {
        "n": "count(*)",
        "hours": "size(collect_set(weeks))",
        "x": "avg(weeks)",
        "y": "avg(minutes)",
    }
    moments |= {name: f"regr_{name}(minutes, weeks)" for name in ("sxx", "sxy", "syy")}
    group_stats = trips.groupBy(*ROUTE, "peak").agg(*alias_columns(moments))

    slope = "try_divide(sum(sxy), sum(sxx))"
    base_intercept, peak_intercept = (
        f"({agg_func}(y, peak) - {slope} * {agg_func}(x, peak))"
        for agg_func in ("min_by", "max_by")
    )
    fit_exprs = {
        "num_journeys": "sum(n)",
        "base_mins": base_intercept,
        "mins_per_week": slope,
        "peak_mins": f"if(count(*) = 2, {peak_intercept} - {base_intercept}, NULL)",
        "rmse_mins": f"sqrt(greatest(sum(syy) - {slope} * sum(sxy), 0) / sum(n))",
    }
    route_trends = group_stats.groupBy(*ROUTE).agg(
        *alias_columns(fit_exprs), F.sum("hours").alias("hours")
    )
    return route_trends.where(
        (col("num_journeys") >= min_journeys) & (col("hours") >= 3)
    ).drop("hours")
