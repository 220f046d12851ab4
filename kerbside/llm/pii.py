"""Detect and redact PII using weak supervision (Ratner et al., 2016), without labelled examples.

Regex, gazetteer and context labelers vote on candidate spans. Expectation-maximisation estimates each labeler's
reliability from their agreement, and the resulting soft labels train a logistic span classifier.

Names on which all labelers abstain are classified by their context words and their own tokens, using weights learnt
from the names that did get votes. A name missing from the gazetteers is therefore still detected if it appears in a
context typical of names, or with a title elsewhere.

Text is processed entirely in Spark SQL. Training collects only the corpus-wide count of each combination of kind,
votes and shape features (a few tens of thousands of combinations at most) and a bounded sample of names.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from kerbside.llm.frames import (
    stash_columns,
    once,
    restore_columns,
    materialise_and_clean_shuffle,
    select_and_cast,
)
from kerbside.llm.logistic import fit_hashed_logistic, fit_logistic, sigmoid
from kerbside.llm.pii_labelers import (
    BASE_KINDS,
    KINDS,
    LABELERS,
    SHAPE_FEATURES,
    WORD_BUCKETS,
    Labelers,
    let_sql,
    prefix_scan_sql,
)

# Prior on each labeler's accuracy, and the weight of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY = 0.85
_PRIOR_VOTES = 20
# Agreement alone cannot distinguish "all correct" from "all wrong", so labelers are assumed better than chance.
_RELIABILITY_RANGE = (0.6, 0.995)
# Maximum soft label for a candidate whose weighted vote is not positive.
_BACKGROUND_RATE = 0.02
_RIDGE = 1.0
# Context words and name tokens are fitted separately; otherwise gazetteer names alone would explain all the labels.
_VIEWS = [[0, 1], [2, 3]]
_WEIGHT_STEPS = 12
_MAX_STEPS = 100_000
_TOLERANCE = 1e-7

_SPAN_OFFSETS_SQL = "'start', span.start, 'end', span.end"
_IS_BASE = f"span.kind < {len(BASE_KINDS)}"
_KIND_NAME = f"array({', '.join(repr(kind.name) for kind in KINDS)})[span.kind]"


@dataclass(frozen=True)
class SpanClassifier:
    """A trained span classifier: labeler reliabilities, plus weights for ``_build_features`` and hashed words."""

    labelers: Labelers
    reliabilities: dict[str, float]
    weights: np.ndarray
    word_weights: np.ndarray

    def accepts(self, candidate: str) -> str:
        """Return a SQL predicate that is true if the candidate is more likely than not to be PII."""
        vote_predicate = f"{self.log_odds(candidate)} > 0"
        threshold = -_log_odds(_BACKGROUND_RATE)
        view_scores = [
            " + ".join(self._word_weight(candidate, word_index) for word_index in view)
            for view in _VIEWS
            if self.word_weights[view].max(axis=1).sum() > threshold
        ]
        is_unlabelled_name = f"size({candidate}.words) > 0 AND forall({candidate}.votes, vote -> vote = 0)"
        return " OR ".join(
            [
                vote_predicate,
                *[
                    f"if({is_unlabelled_name}, {score} > {threshold:.9f}D, false)"
                    for score in view_scores
                ],
            ]
        )

    def _word_weight(self, candidate: str, word_index: int) -> str:
        """Return SQL that looks up a word's weight. Weights are quantised to one byte so a row fits in one literal."""
        quantised = (
            np.rint(self.word_weights[word_index] * _WEIGHT_STEPS).clip(-128, 127) + 128
        ).astype(np.uint8)
        byte_sql = f"substr(X'{quantised.tobytes().hex()}', {candidate}.words[{word_index}] + 1, 1)"
        return f"(int(conv(hex({byte_sql}), 16, 10)) - 128) / {_WEIGHT_STEPS}"

    def log_odds(self, candidate: str) -> str:
        """Return SQL for the log-odds that a candidate is PII."""
        features = [
            *[f"int({candidate}.kind = {kind})" for kind in range(len(KINDS))],
            *[f"{candidate}.votes[{index}]" for index in range(len(LABELERS))],
            *[f"{candidate}.shapes[{index}]" for index in range(len(SHAPE_FEATURES))],
            f"int(aggregate({candidate}.votes, 0, (total, vote) -> total + vote) <= 0)",
        ]
        return " + ".join(
            f"{weight:.9f}D * {feature}"
            for weight, feature in zip(self.weights, features, strict=True)
        )


def _build_features(kind: int, votes: list[int], shapes: list[int]) -> list[float]:
    """Build a feature vector: one-hot kind, votes, shape features and a flag for no positive majority."""
    return [*np.eye(len(KINDS))[kind], *votes, *shapes, sum(votes) <= 0]


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it votes, using expectation-maximisation (Dawid and Skene, 1979).

    Each row of ``votes`` (1, -1, or 0 to abstain) represents ``counts`` candidates. Rows with fewer than two votes
    carry no information about reliability, so dropping them only speeds up convergence.
    """
    informative = np.count_nonzero(votes, axis=1) > 1
    votes = votes[informative]
    counts = counts[informative]
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_STEPS):
        pii_probs = sigmoid(votes @ _log_odds(reliabilities))
        expected_correct = (counts * pii_probs) @ (votes > 0) + (
            counts * (1 - pii_probs)
        ) @ (votes < 0)
        accuracies = (expected_correct + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        reliabilities, previous = accuracies.clip(*_RELIABILITY_RANGE), reliabilities
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            return reliabilities
    raise ArithmeticError(f"reliabilities did not settle in {_MAX_STEPS} steps")


def train_span_classifier(
    docs: DataFrame, labelers: Labelers = Labelers(), max_names: int = 100_000
) -> SpanClassifier:
    """Train a classifier from the votes on all candidates in ``docs``. With no votes, labelers are weighted equally.

    Word weights are fitted on a hash-based sample of at most ``max_names`` distinct names in context.
    """
    candidates = select_and_cast(docs, text="string").selectExpr(
        f"inline({labelers.candidates()})"
    )
    candidate_counts = materialise_and_clean_shuffle(
        candidates.groupBy("kind", "votes", "shapes", "words").count()
    )
    patterns = sorted(
        candidate_counts.groupBy("kind", "votes", "shapes")
        .agg(F.sum("count").alias("count"))
        .collect()
    )
    names = candidate_counts.where("size(words) > 0").select("votes", "words")
    sample = (
        names.orderBy(xxhash64("votes", "words")).limit(max_names).coalesce(1).collect()
    )
    votes = np.array([pattern.votes for pattern in patterns]).reshape(-1, len(LABELERS))
    counts = np.array([pattern["count"] for pattern in patterns], float)

    reliabilities = estimate_reliabilities(votes, counts)
    vote_weights = _log_odds(reliabilities)
    soft_labels = np.where(
        votes @ vote_weights > 0,
        sigmoid(votes @ vote_weights),
        np.minimum(sigmoid(votes @ vote_weights), _BACKGROUND_RATE),
    )
    # The prior makes the classifier fall back to the weighted vote where the corpus has no examples.
    prior = np.concatenate(
        [
            np.zeros(len(KINDS)),
            vote_weights,
            np.zeros(len(SHAPE_FEATURES)),
            [_log_odds(_BACKGROUND_RATE)],
        ]
    )
    features = np.array(
        [_build_features(*pattern[:3]) for pattern in patterns]
    ).reshape(-1, len(prior))
    weights = fit_logistic(features, soft_labels, counts, _RIDGE, prior)
    return SpanClassifier(
        labelers,
        dict(zip(LABELERS, reliabilities.tolist())),
        weights,
        _fit_word_weights(sample, vote_weights),
    )


def _fit_word_weights(names: list[Row], vote_weights: np.ndarray) -> np.ndarray:
    """Fit word weights using positive-unlabelled learning (Elkan and Noto, 2008).

    Candidates without votes are down-weighted because many of them are real names. Coverage, the fraction of real
    names that get a vote, is estimated as the fraction of names with a cue that also match a gazetteer.
    """
    votes = np.array([name.votes for name in names]).reshape(-1, len(LABELERS))
    if not (votes > 0).any():
        return np.zeros((sum(map(len, _VIEWS)), WORD_BUCKETS))
    has_cue, in_gazetteer = (
        votes[:, LABELERS.index(labeler)] > 0 for labeler in ("cue", "gazetteer")
    )
    coverage = ((has_cue & in_gazetteer).sum() + 1) / (has_cue.sum() + 2)
    has_vote = votes.any(axis=1)
    targets = has_vote * sigmoid(votes @ vote_weights)
    sample_weights = np.where(has_vote, 1, coverage / (2 - coverage))
    words = np.array([name.words for name in names])
    intercept = _log_odds(_BACKGROUND_RATE)
    view_weights = [
        fit_hashed_logistic(
            words[:, view], WORD_BUCKETS, targets, sample_weights, _RIDGE, intercept
        )
        for view in _VIEWS
    ]
    return np.vstack(view_weights)


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and ``end`` (code points, end exclusive) of each PII span in ``text``.

    Matches of ``BASE_KINDS`` that pass validation are always included, with ``base`` set to true. The classifier,
    trained on ``docs`` by default, adds spans of the other kinds unless they are nested in another span. If two kinds
    match the same span, the earlier one in ``KINDS`` takes precedence. Spans are sorted by kind, then by start.
    Null or empty text has no spans, and duplicate rows get identical spans.
    Text is never truncated, empty input gives empty output, and added columns overwrite any of the same name.
    """
    sorted_by_kind = f"sort_array(transform(spans, span -> named_struct('kind', span.kind, {_SPAN_OFFSETS_SQL})))"
    output_struct = (
        f"named_struct('kind', {_KIND_NAME}, {_SPAN_OFFSETS_SQL}, 'base', {_IS_BASE})"
    )
    spans = f"transform({sorted_by_kind}, span -> {output_struct})"
    return restore_columns(_with_spans(docs, classifier), docs, spans=spans)


def redact_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are fully redacted, and a nested span gets no placeholder of its own. Null text stays null.
    """
    preceding_text = "array_join(slice(characters, span.covered + 1, greatest(span.start - span.covered, 0)), '')"
    segment = f"if(span.end > span.covered, concat({preceding_text}, '[', upper({_KIND_NAME}), ']'), '')"
    trailing_text = "substring(text, array_max(spans.end) + 1)"
    joined_segments = f"array_join(transform(spans, span -> {segment}), '')"
    redacted = let_sql(
        "characters", "split(text, '')", f"concat({joined_segments}, {trailing_text})"
    )
    return restore_columns(
        _with_spans(docs, classifier),
        docs,
        text=f"if(size(spans) > 0, {redacted}, text)",
    )


def _with_spans(docs: DataFrame, classifier: SpanClassifier | None) -> DataFrame:
    """Stash the columns of ``docs`` and add ``spans``, sorted by start and then longest first.

    Each span's ``covered`` field is the maximum end offset of the preceding spans.
    """
    classifier = classifier or train_span_classifier(docs)
    is_pii = f"if({_IS_BASE}, span.valid, {classifier.accepts('span')})"
    accepted = f"filter({classifier.labelers.candidates()}, span -> {is_pii})"
    sort_key = "named_struct('start', span.start, 'longest_first', -span.end, 'kind', span.kind, 'end', span.end)"
    span_struct = f"named_struct('kind', span.kind, {_SPAN_OFFSETS_SQL}, 'covered', coalesce(get(reach, at - 1), 0))"
    with_coverage = let_sql(
        "reach",
        prefix_scan_sql("ordered.end", "greatest({}, {})"),
        f"transform(ordered, (span, at) -> {span_struct})",
    )
    spans = let_sql(
        "ordered",
        f"sort_array(transform({accepted}, span -> {sort_key}))",
        f"filter({with_coverage}, span -> {_IS_BASE} OR span.end > span.covered)",
    )
    return stash_columns(docs, text="string").withColumn("spans", once(expr(spans)))


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
