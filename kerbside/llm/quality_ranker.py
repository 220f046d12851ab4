"""A quality classifier trained on pairwise document preferences (Bradley and Terry, 1952).

A text's Bradley-Terry *strength* is linear in its features, and the probability that one text is preferred to another
is the logistic function of their difference in strength. Preferences only give a relative ranking, so the acceptance
threshold is set at a quantile of the strengths across the whole corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    floor,
    lit,
    xxhash64,
)

from kerbside.llm.frames import (
    stash_columns,
    once,
    restore_columns,
    chunked_arrow_udf,
    select_and_cast,
)
from kerbside.llm.logistic import fit_logistic
from kerbside.llm.text_measures import compute_text_metrics

PASS_THRESHOLD = 0.7

_RIDGE = 0.01
_PAIRS_PER_EXAMPLE = 8
_STEPS_PER_UNIT = 100

# Maps the numerator of each ratio feature to its denominator.
_RATIO_DENOMINATORS = {
    "n_words": "word_chars",
    "n_symbols": "word_chars",
    "n_letters": "word_chars",
    "n_capitals": "word_chars",
    "n_digits": "word_chars",
    "n_stops": "word_chars",
    "n_exclamations": "word_chars",
    "n_lines": "n_words",
    "n_dup_lines": "n_lines",
    "n_repeat_words": "n_words",
    "n_echoes": "n_words",
    "n_short_words": "n_words",
}
_FEATURE_COUNT = 2 * len(_RATIO_DENOMINATORS) + 1


@dataclass(frozen=True)
class QualityRanker:
    """A linear ranker defined by its feature ``weights`` and ``cut``, the minimum strength for acceptance."""

    weights: np.ndarray
    cut: float = 0.0

    def strength(self, text: Column | str) -> Column:
        """Return the log-odds that a text is preferred to one of strength 0, or null if it has no words."""
        weights = self.weights

        def compute_strengths(texts: pa.Array) -> pa.Array:
            features = _extract_features(texts)
            return pa.array(
                (features * weights).sum(axis=1), mask=~features.any(axis=1)
            )

        return chunked_arrow_udf(compute_strengths, "double")(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1, increasing with strength) and ``accepted`` (``score >= PASS_THRESHOLD``).

        The score depends only on the text and equals ``PASS_THRESHOLD`` when the strength equals ``cut``. Null text
        and text without words score 0. Documents with equal strength are accepted or rejected together.
        Text is never truncated, empty input gives empty output, and added columns overwrite any of the same name.
        """
        with_strength = stash_columns(docs, text="string").withColumn(
            "strength", once(self.strength("text"))
        )
        odds_against = exp(self.cut - col("strength")) * (
            (1 - PASS_THRESHOLD) / PASS_THRESHOLD
        )
        score = coalesce(1 / (1 + odds_against), lit(0.0))
        return restore_columns(
            with_strength, docs, score=score, accepted=score >= PASS_THRESHOLD
        )


def fit_to_labels(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_examples: int = 20_000,
) -> QualityRanker:
    """Fit a ranker on pairs of positive (``quality`` 1) and negative (``quality`` 0) documents from ``labels``.

    At most ``max_examples`` labelled documents are sampled by a hash of ``doc_id``. Pairs are sampled too, rather than
    taking the full cross product. The threshold is the ``reject_share`` quantile of the strengths of all ``docs``,
    defaulting to the quantile that misclassifies the fewest labelled examples.

    Null labels, conflicting labels and labels for documents that are missing or have no words are ignored. If either
    class is empty, no pairs can be formed and every text that has words is accepted.
    """
    labels_by_doc = (
        select_and_cast(labels, doc_id="long", quality="int")
        .dropna()
        .where("quality IN (0, 1)")
        .groupBy("doc_id")
    )
    consistent_labels = labels_by_doc.agg(avg("quality").alias("quality")).where(
        "quality IN (0, 1)"
    )
    matched_labels = consistent_labels.join(
        select_and_cast(docs, doc_id="long"), "doc_id", "left_semi"
    )
    sampled_labels = dict(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
        .coalesce(1)
        .collect()
    )
    features = _collect_features_by_id(docs, list(sampled_labels))
    positives, negatives = (
        np.array(
            [row for doc_id, row in features.items() if sampled_labels[doc_id] == label]
        ).reshape(-1, _FEATURE_COUNT)
        for label in (1, 0)
    )
    if not (len(positives) and len(negatives)):
        return QualityRanker(np.zeros(_FEATURE_COUNT), -1 / _STEPS_PER_UNIT)

    rng = np.random.default_rng(0)
    pairs_per_round = max(len(positives), len(negatives))
    winners, losers = (
        examples[
            np.concatenate(
                [
                    np.resize(rng.permutation(len(examples)), pairs_per_round)
                    for _ in range(_PAIRS_PER_EXAMPLE)
                ]
            )
        ]
        for examples in (positives, negatives)
    )
    weights = _fit_bradley_terry(winners - losers, 1 / _PAIRS_PER_EXAMPLE)
    thresholds, cdf = _compute_score_cdf(docs, weights)
    if reject_share is None:
        reject_share = cdf[
            _min_error_threshold_index(
                thresholds, positives @ weights, negatives @ weights
            )
        ]
    return QualityRanker(
        weights, _threshold_for_reject_rate(reject_share, thresholds, cdf)
    )


def fit_to_preferences(
    docs: DataFrame,
    preferences: DataFrame,
    reject_share: float,
    max_pairs: int = 20_000,
) -> QualityRanker:
    """Fit a ranker on at most ``max_pairs`` rows of ``preferences``, each a ``winner`` and a ``loser`` document ID.

    The threshold is the ``reject_share`` quantile of the strengths of all ``docs``. Pairs missing a text are ignored.
    """
    non_null_pairs = select_and_cast(preferences, winner="long", loser="long").dropna()
    pairs = (
        non_null_pairs.orderBy(xxhash64("winner", "loser"))
        .limit(max_pairs)
        .coalesce(1)
        .collect()
    )
    features = _collect_features_by_id(
        docs, list({doc_id for pair in pairs for doc_id in pair})
    )
    differences = [
        features[winner] - features[loser]
        for winner, loser in pairs
        if {winner, loser} <= features.keys()
    ]
    weights = _fit_bradley_terry(np.array(differences).reshape(-1, _FEATURE_COUNT), 1.0)
    return QualityRanker(
        weights,
        _threshold_for_reject_rate(reject_share, *_compute_score_cdf(docs, weights)),
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return one row of features in [0, 1] per text, all 0 if it has no words. Square roots amplify small ratios."""
    counts = compute_text_metrics(texts)
    ratios = np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in _RATIO_DENOMINATORS.items()
        ]
    )
    return np.column_stack(
        [ratios, np.sqrt(ratios), np.tanh(np.log1p(counts["n_words"]) / 8)]
    )


def _collect_features_by_id(
    docs: DataFrame, doc_ids: list[int]
) -> dict[int, np.ndarray]:
    """Collect one feature vector per ID in a bounded list, sorted by ID. Documents without words are omitted."""

    def compute_feature_lists(texts: pa.Array) -> pa.Array:
        return pa.array(list(_extract_features(texts)), pa.list_(pa.float64()))

    requested_ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(doc_ids, pa.int64())})
    )
    texts = select_and_cast(docs, doc_id="long", text="string").join(
        broadcast(requested_ids), "doc_id", "left_semi"
    )
    doc_features = texts.select(
        "doc_id",
        chunked_arrow_udf(compute_feature_lists, "array<double>")("text").alias(
            "features"
        ),
    )
    table = (
        doc_features.groupBy("doc_id")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    return {
        doc_id: row
        for doc_id, row in zip(
            table["doc_id"].to_pylist(), table["features"].to_numpy()
        )
        if row.any()
    }


def _fit_bradley_terry(differences: np.ndarray, weight_per_pair: float) -> np.ndarray:
    """Fit Bradley-Terry weights from pairwise feature differences (winner minus loser)."""
    targets = np.ones(len(differences))
    return fit_logistic(differences, targets, weight_per_pair * targets, _RIDGE)


def _compute_score_cdf(
    docs: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return evenly spaced thresholds spanning all text strengths, and the exact fraction of texts below each.

    Features lie in [0, 1], so the weights bound the number of histogram bins regardless of corpus size.
    """
    strengths = select_and_cast(docs, text="string").select(
        QualityRanker(weights).strength("text").alias("strength")
    )
    histogram = strengths.groupBy(
        floor(col("strength") * _STEPS_PER_UNIT + 0.5)
    ).count()
    counts = {
        bin_id: count for bin_id, count in histogram.collect() if bin_id is not None
    } or {0: 1}
    bins = range(min(counts), max(counts) + 1)
    cumulative_counts = np.cumsum([0, *(counts.get(bin_id, 0) for bin_id in bins)])
    return (
        np.arange(bins.start, bins.stop + 1) - 0.5
    ) / _STEPS_PER_UNIT, cumulative_counts / cumulative_counts[-1]


def _min_error_threshold_index(
    thresholds: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> int:
    """Return the index of the threshold that misclassifies the fewest labelled strengths, or the middle one on ties."""
    errors = (
        np.searchsorted(np.sort(positives), thresholds)
        + len(negatives)
        - np.searchsorted(np.sort(negatives), thresholds)
    )
    best_indices = np.flatnonzero(errors == errors.min())
    return best_indices[len(best_indices) // 2]


def _threshold_for_reject_rate(
    reject_share: float, thresholds: np.ndarray, cdf: np.ndarray
) -> float:
    """Return the middle threshold among those that reject the most texts without exceeding ``reject_share``.

    Texts tied at the boundary are therefore accepted.
    """
    if not 0 <= reject_share <= 1:
        raise ValueError("reject_share must be between 0 and 1")
    candidates = thresholds[cdf == cdf[cdf <= reject_share].max()]
    return float(candidates[len(candidates) // 2])
