"""Quality rules with limits derived from the corpus, since typical values vary by language and source.

Each signal is summarised per language and source in a KLL quantile sketch (Karnin, Lang and Liberty, 2016). The
sketches are built map-side and then merged, so a very large source does not cause reducer skew.
Limits are interquartile range (IQR) fences. Unlike a percentile cutoff, they drop nothing from a clean source.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, struct, when

from kerbside.llm.crowds import join_per_group
from kerbside.llm.frames import (
    stash_columns,
    once,
    restore_columns,
    materialise_and_clean_shuffle,
    select_and_cast,
)
from kerbside.llm.text_measures import TEXT_METRICS, text_metrics
from kerbside.scale.frames import join_null_safe, alias_columns

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SKETCH_SIZE = 2048
_GROUP_COLUMNS = ["lang", "source"]
_FAILS_BASE_RULES = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
)


class QualitySignal(NamedTuple):
    """A ratio of text metrics that is flagged when too high or, if ``two_sided``, also when too low.

    Most documents have no symbols or repeats at all, so ``least_spread`` sets a floor on the IQR to keep a single
    stray character from making a document an outlier.
    """

    ratio: str
    least_spread: float
    two_sided: bool = False


SIGNALS = {
    "word_length": QualitySignal("word_chars / n_words", 0.4, two_sided=True),
    "symbols": QualitySignal("n_symbols / n_words", 0.03),
    "non_letters": QualitySignal("1 - n_letters / word_chars", 0.04),
    "capitals": QualitySignal("n_capitals / word_chars", 0.04),
    "duplicate_lines": QualitySignal("n_dup_lines / n_lines", 0.1),
    "repeated_words": QualitySignal("n_repeat_words / n_words", 0.1),
}


def sketch_signals(docs: DataFrame) -> DataFrame:
    """Compute ``n_docs`` and a sketch of each signal per ``lang`` and ``source``, for documents passing the base rules.

    The result can be stored and unioned with later batches before being passed to ``compute_adaptive_limits``.
    """
    return _aggregate_sketches(
        _with_measures(
            select_and_cast(docs, lang="string", source="string", text="string")
        )
    )


def compute_adaptive_limits(
    sketches: DataFrame, iqr_multiplier: float = 3.0, min_docs: int = 50
) -> DataFrame:
    """Compute ``limits`` per ``lang`` and ``source``, set ``iqr_multiplier`` IQRs beyond each signal's quartiles.

    A group with fewer than ``min_docs`` documents falls back to the limits from its language's merged sketches. If the
    language is also too small, it falls back to the corpus-wide limits.
    """
    limits = struct(
        *[
            _iqr_bounds(name, signal, iqr_multiplier).alias(name)
            for name, signal in SIGNALS.items()
        ]
    )
    limits_or_null = when(col("n_docs") >= min_docs, limits)
    group_sketches = materialise_and_clean_shuffle(_merge(sketches, _GROUP_COLUMNS))
    language_sketches = _merge(group_sketches, ["lang"])
    corpus_limits = (
        _merge(language_sketches, []).where("n_docs > 0").select(limits).scalar()
    )
    group_limits = group_sketches.select(*_GROUP_COLUMNS, limits_or_null.alias("own"))
    joined = join_null_safe(
        group_limits,
        language_sketches.select("lang", limits_or_null.alias("of_language")),
        ["lang"],
    )
    return materialise_and_clean_shuffle(
        joined.select(
            *_GROUP_COLUMNS,
            coalesce("own", "of_language", corpus_limits).alias("limits"),
        )
    )


def apply_quality_rules(docs: DataFrame, limits: DataFrame | None = None) -> DataFrame:
    """Add the text metrics, ``base_failed``, ``outliers`` (the signals outside their limits) and ``kept``.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words (including null or empty text) or more than
    ``MAX_REPEAT_PERCENT`` percent repeated words. Other texts are kept unless they have outliers. Limits are inclusive
    and default to those from ``compute_adaptive_limits`` for ``docs``. A null language or source forms its own group,
    and a group without limits has no outliers. Duplicate rows are counted separately.
    Text is never truncated, empty input gives empty output, and added columns overwrite any of the same name.
    """
    limits = compute_adaptive_limits(sketch_signals(docs)) if limits is None else limits
    stashed = stash_columns(docs, lang="string", source="string", text="string")
    return _apply_limits(_with_measures(stashed), docs, limits, sized_like=stashed)


def evaluate_quality(docs: DataFrame) -> DataFrame:
    """Like ``apply_quality_rules``, but drop ``text``. Metrics are materialised so the text is scanned only once."""
    without_text = restore_columns(
        _with_measures(stash_columns(docs, text="string")),
        docs,
        **{name: name for name in TEXT_METRICS},
    ).drop("text")
    metrics = materialise_and_clean_shuffle(
        stash_columns(
            without_text,
            lang="string",
            source="string",
            **dict.fromkeys(TEXT_METRICS, "long"),
        )
    )
    return _apply_limits(
        metrics,
        without_text,
        compute_adaptive_limits(_aggregate_sketches(metrics)),
        sized_like=metrics,
    )


def _aggregate_sketches(metrics: DataFrame) -> DataFrame:
    sketch_exprs = {
        name: f"kll_sketch_agg_double({signal.ratio}, {_SKETCH_SIZE})"
        for name, signal in SIGNALS.items()
    }
    return (
        metrics.where(f"NOT ({_FAILS_BASE_RULES})")
        .groupBy(*_GROUP_COLUMNS)
        .agg(*alias_columns({"n_docs": "count(*)", **sketch_exprs}))
    )


def _apply_limits(
    metrics: DataFrame, docs: DataFrame, limits: DataFrame, sized_like: DataFrame
) -> DataFrame:
    joined = join_per_group(
        metrics, limits.select(*_GROUP_COLUMNS, "limits"), _GROUP_COLUMNS, sized_like
    )
    outlier_exprs = ", ".join(
        f"if({signal.ratio} < limits.{name}.low OR {signal.ratio} > limits.{name}.high, '{name}', NULL)"
        for name, signal in SIGNALS.items()
    )
    with_outliers = joined.withColumn(
        "outliers",
        expr(
            f"if({_FAILS_BASE_RULES}, array(), array_compact(array({outlier_exprs})))"
        ),
    )
    keep_predicate = f"NOT ({_FAILS_BASE_RULES} OR size(outliers) > 0)"
    result_columns = {
        "base_failed": _FAILS_BASE_RULES,
        "outliers": "outliers",
        "kept": keep_predicate,
    }
    return restore_columns(
        with_outliers, docs, **{name: name for name in TEXT_METRICS}, **result_columns
    )


def _with_measures(docs: DataFrame) -> DataFrame:
    return docs.withColumn("measures", once(text_metrics("text"))).select(
        "*", "measures.*"
    )


def _merge(sketches: DataFrame, keys: list[str]) -> DataFrame:
    merge_exprs = {
        name: f"kll_merge_agg_double({name}, {_SKETCH_SIZE})" for name in SIGNALS
    }
    return sketches.groupBy(*keys).agg(
        *alias_columns({"n_docs": "sum(n_docs)", **merge_exprs})
    )


def _iqr_bounds(
    sketch_column: str, signal: QualitySignal, iqr_multiplier: float
) -> Column:
    q1, q3 = (
        expr(f"kll_sketch_get_quantile_double({sketch_column}, {rank}D)")
        for rank in (0.25, 0.75)
    )
    margin = iqr_multiplier * greatest(q3 - q1, lit(signal.least_spread))
    lower_bound = q1 - margin if signal.two_sided else lit(0.0)
    return struct(lower_bound.alias("low"), (q3 + margin).alias("high"))
