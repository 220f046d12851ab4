"""Service metrics from stored journey summaries: volume, running times and service gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_add,
    explode,
    expr,
    row_number,
    size,
    unix_date,
    when,
)

from kerbside.functions.times import (
    WEEK,
    hour_of_day,
    is_weekend,
    plus_seconds,
    utc_date,
)
from kerbside.scale.frames import join_null_safe, alias_columns
from kerbside.scale.grouped import SkewAwareGroups, Quantile, median
from kerbside.schemas import JOURNEY, ROUTE

# Minimum number of segments for a journey's median speed to be meaningful.
MIN_SEGMENTS = 10

# Upper quartile of the standard normal distribution, used to derive a z-score from the median absolute deviation.
NORMAL_QUARTILE = 0.6745


def origin_destination_matrix(summaries: DataFrame) -> DataFrame:
    """Aggregate journey counts, lines, and median duration and distance per origin-destination pair."""
    keys = ["origin_ref", "destination_ref"]
    trips = summaries.dropna(subset=keys)
    matrix = SkewAwareGroups.by(trips, keys).aggregate(
        num_journeys="count(*)",
        num_days=size(collect_set(utc_date("hour"))).cast("long"),
        lines="sort_array(collect_set(line_ref))",
        median_hrs=median("time_total_hrs"),
        median_miles=median("dist_total_miles"),
    )
    counts = trips.groupBy(*keys).count()
    departure_counts = counts.groupBy("origin_ref").agg(
        F.sum("count").alias("departures")
    )
    return_counts = counts.toDF("destination_ref", "origin_ref", "returns")
    return (
        matrix.join(departure_counts, "origin_ref")
        .join(return_counts, keys, "left")
        .selectExpr(
            *matrix.columns,
            "num_journeys / departures AS origin_share",
            "coalesce(returns, 0) AS return_journeys",
        )
    )


def runtime_reliability(summaries: DataFrame) -> DataFrame:
    """Compute exact running-time percentiles per route, day type and hour of day, for timetable planning."""
    time_bucket = {
        "day_type": when(is_weekend("hour"), "weekend").otherwise("weekday"),
        "hour_num": hour_of_day("hour"),
    }
    trips = (
        summaries.dropna(subset=ROUTE)
        .where("time_total_hrs > 0")
        .withColumns(time_bucket)
    )
    percentiles = {
        f"p{percent}_hrs": Quantile("time_total_hrs", percent / 100)
        for percent in (10, 50, 95)
    }
    runtime_stats = SkewAwareGroups.by(trips, [*ROUTE, *time_bucket]).aggregate(
        num_journeys="count(*)", **percentiles
    )
    return runtime_stats.withColumn("planning_ratio", col("p95_hrs") / col("p50_hrs"))


def slowest_journeys(summaries: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` slowest journeys per line and direction. Each task shuffles only its local top N."""
    keys = ["line_ref", "direction_ref"]
    eligible = summaries.where(
        f"num_points >= {MIN_SEGMENTS} AND speed_med_mph IS NOT NULL"
    )
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy("speed_med_mph", JOURNEY)
    )
    slowest = eligible.withColumn("place", rank).where(col("place") <= top_n)
    group_sizes = eligible.groupBy(*keys).agg(count("*").alias("group_size"))
    return join_null_safe(slowest, group_sizes, keys).select(
        *keys,
        "place",
        JOURNEY,
        "hour",
        "vehicle_ref",
        "speed_med_mph",
        "time_total_hrs",
        "group_size",
    )


def line_speed_trend(summaries: DataFrame) -> DataFrame:
    """Compute each line's median speed per date, over the trailing week, and on the same day a week earlier."""
    exploded = summaries.where("speed_med_mph IS NOT NULL").withColumn(
        "days_later", explode(expr("sequence(0, 6)"))
    )
    windowed = exploded.select(
        "line_ref",
        date_add(utc_date("hour"), "days_later").alias("departure_date"),
        "speed_med_mph",
        expr("if(days_later = 0, speed_med_mph, NULL) AS same_day_mph"),
    )
    daily_stats = SkewAwareGroups.by(
        windowed, ["line_ref", "departure_date"]
    ).aggregate(
        num_journeys="count(same_day_mph)",
        day_mph=median("same_day_mph"),
        week_journeys="count(*)",
        week_mph=median("speed_med_mph"),
    )
    week_ago_window = (
        Window.partitionBy("line_ref")
        .orderBy(unix_date("departure_date"))
        .rangeBetween(-7, -7)
    )
    return daily_stats.where("num_journeys > 0").withColumn(
        "week_ago_mph", F.max("day_mph").over(week_ago_window)
    )


def missing_service(summaries: DataFrame) -> DataFrame:
    """Find hours when a line had fewer departures from a terminal than that hour's median over the prior four weeks."""
    lookback_weeks = 4
    keys = ["line_ref", "origin_ref", "hour"]
    counts = summaries.where("origin_ref IS NOT NULL").groupBy(*keys).count()
    shifted = counts.withColumn(
        "weeks_later", explode(expr(f"sequence(0, {lookback_weeks})"))
    )
    shifted = shifted.withColumn(
        "hour", plus_seconds("hour", col("weeks_later") * WEEK)
    )

    min_hour, max_hour = (
        summaries.select(agg_func("hour")).scalar() for agg_func in (F.min, F.max)
    )
    current_count, *prior_counts = (
        f"sum(if(weeks_later = {week}, count, 0))" for week in range(lookback_weeks + 1)
    )
    prior_counts_sql = ", ".join(prior_counts)
    middle_two_sum = f"{' + '.join(prior_counts)} - greatest({prior_counts_sql}) - least({prior_counts_sql})"
    return (
        shifted.where(
            col("hour").between(plus_seconds(min_hour, lookback_weeks * WEEK), max_hour)
        )
        .groupBy(*keys)
        .agg(
            *alias_columns(
                {
                    "observed_journeys": current_count,
                    "expected_journeys": f"({middle_two_sum}) / 2",
                }
            )
        )
        .withColumn("shortfall", expr("expected_journeys - observed_journeys"))
        .where("shortfall > 0")
    )


def runtime_outliers(
    summaries: DataFrame, max_score: float = 3.5, min_journeys: int = 10
) -> DataFrame:
    """Return journeys whose duration has an absolute robust z-score above ``max_score`` within their route."""
    trips = summaries.select(JOURNEY, *ROUTE, "time_total_hrs").dropna()
    route_medians = SkewAwareGroups.by(trips, ROUTE).aggregate(
        journeys="count(*)", median_hrs=median("time_total_hrs")
    )
    with_median = trips.join(
        route_medians.where(col("journeys") >= min_journeys), ROUTE
    )
    deviations = with_median.withColumn(
        "deviation", expr("abs(time_total_hrs - median_hrs)")
    )
    route_stats = SkewAwareGroups.by(deviations, ROUTE, sized_like=trips).aggregate(
        median_hrs="max(median_hrs)", mad_hrs=median("deviation")
    )
    score = f"try_divide({NORMAL_QUARTILE}D * (time_total_hrs - median_hrs), mad_hrs) AS score"
    return (
        trips.join(route_stats, ROUTE)
        .selectExpr(*trips.columns, "median_hrs", "mad_hrs", score)
        .where(F.abs("score") > max_score)
    )
