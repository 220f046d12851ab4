"""Mix sources to target weights by Poisson resampling."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    length,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from kerbside.llm.crowds import join_per_group
from kerbside.llm.frames import (
    stash_columns,
    once,
    restore_columns,
    materialise_and_clean_shuffle,
    get_shuffle_partitions,
    select_and_cast,
)
from kerbside.scale.frames import join_null_safe

_COPIES_PER_RUN = 64


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the ``size`` in characters, target ``share`` and sampling ``rate`` of each ``source``.

    Shares are proportional to ``weights``, where unlisted sources have weight 0. By default they are proportional to
    ``size ** (1 / temperature)``, which upsamples small sources. The expected size of the mix is ``epochs`` times that
    of the corpus. Null is treated as its own source, and a source with no text gets a share of 0.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "temperature must be positive, and epochs and weights finite and not negative"
        )
    by_source = select_and_cast(docs, source="string", text="string").groupBy("source")
    sizes = by_source.agg(coalesce(F.sum(length("text")), lit(0)).alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        target_weights = docs.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        weighted = join_null_safe(sizes, target_weights, ["source"], "left")
    weighted = materialise_and_clean_shuffle(
        weighted.withColumn("weight", expr("if(size > 0, coalesce(weight, 0), 0)"))
    )
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0)) / greatest("size", lit(1))
    return weighted.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Poisson-resample rows at the per-source rates from ``compute_sampling_rates`` and shuffle the result.

    Adds ``n_copies``, ``copy`` (zero-based) and ``shuffle_key``. The output is partitioned and sorted within partitions
    by that key, so any partition, or any prefix of one, is an unbiased sample of the mix.

    Sampling uses a hash of ``seed``, ``doc_id`` and ``text``, so it is deterministic across task retries and
    repartitioning. Duplicate rows hash identically, so their copies share a ``shuffle_key`` and end up adjacent. Rows
    with nulls or empty text are sampled like any other.
    Texts are never truncated, empty input gives empty output, and added columns overwrite any of the same name.
    """
    rates = compute_sampling_rates(docs, weights, temperature, epochs).select(
        "source", "rate"
    )
    stashed = stash_columns(docs, doc_id="long", text="string", source="string")
    with_rates = join_per_group(stashed, rates, ["source"], stashed)
    hashed = with_rates.withColumn("draw", xxhash64(lit(seed), "doc_id", "text"))
    uniform = (shiftrightunsigned("draw", 12) + 0.5) / float(1 << 52)
    sampled = hashed.withColumn(
        "n_copies", once(poisson_quantile(uniform, col("rate")))
    ).where("n_copies > 0")

    n_partitions = get_shuffle_partitions(docs)
    runs = sampled.withColumn(
        "first", expr(f"explode(sequence(0L, n_copies - 1, {_COPIES_PER_RUN}L))")
    )
    if not rates.where(col("rate") > _COPIES_PER_RUN).isEmpty():
        # Avoid skew: the few tasks that read a small, heavily upsampled source would otherwise write all its copies.
        runs = runs.repartition(n_partitions, "draw", "first")
    last_copy_sql = f"least(first + {_COPIES_PER_RUN}, n_copies) - 1"
    copies = runs.withColumn("copy", expr(f"explode(sequence(first, {last_copy_sql}))"))
    mixed = restore_columns(
        copies,
        docs,
        n_copies="n_copies",
        copy="copy",
        shuffle_key="xxhash64(draw, copy)",
    )
    return mixed.repartition(n_partitions, "shuffle_key").sortWithinPartitions(
        "shuffle_key"
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches ``probability``.

    The PMF is computed in log space because its first term underflows for means above about 700.
    """

    def make_state(count: Column, log_mass: Column, cumulative: Column) -> Column:
        return struct(
            count.alias("count"),
            log_mass.alias("log_mass"),
            cumulative.alias("cumulative"),
        )

    def accumulate(acc: Column, count: Column) -> Column:
        log_mass = acc["log_mass"] + log(mean / count)
        next_state = make_state(count, log_mass, acc["cumulative"] + exp(log_mass))
        return when(acc["cumulative"] < probability, next_state).otherwise(acc)

    # The tail probability beyond this upper bound is negligible at double precision.
    counts = sequence(lit(1), ceil(mean + 9 * sqrt(mean) + 16))
    return aggregate(
        counts, make_state(lit(0).cast("long"), -mean, exp(-mean)), accumulate
    )["count"]
