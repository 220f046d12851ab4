"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import math
import re
from dataclasses import replace
from hashlib import sha256
from random import Random

import numpy as np
import pytest
import regex

from kerbside.llm import queries
from kerbside.llm.pii import (
    estimate_reliabilities,
    find_personal_data,
    redact_personal_data,
    train_span_classifier,
)
from kerbside.llm.pii_labelers import (
    KINDS,
    LEARNT_KINDS,
    NON_PERSON_WORDS,
    WORD_BUCKETS,
    PiiKind,
    Labelers,
)
from tests.llm.corpus import (
    doc,
    frame,
    collect_in_order,
    edge_case_documents,
    prose,
    run_sql,
)

REDACTION_CASES = {
    "😀 mail é.a@b.example, ok": "😀 mail é[EMAIL], ok",
    "+1 (555) 555-0100 10.0.0.1 x": "+1 [LOCAL_PHONE] [IP] x",
    "+49 10.0.0.111@b.example!": "[PHONE][EMAIL]!",
    "4111 1111 1111 1111 or 9111222233334440": "[CARD] or [ACCOUNT]",
    "Call (555) 555-0199 today": "Call [LOCAL_PHONE] today",
    "Dear Mr. John Smith, and Contact Maria Garcia": "Dear Mr. [NAME], and Contact [NAME]",
    "born on 1980-02-03, SSN 219-09-9999": "born on [BIRTH_DATE], SSN [NATIONAL_ID]",
    "She lives at 12 Example Street.": "She lives at [ADDRESS].",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
    "IBAN DE00 1111 2222 3333 4444 55.": "IBAN [ACCOUNT].",
    "jo [at] mail [dot] com": "[MASKED_EMAIL]",
    "Dear Mr. O'Brien, and Dr. McDonald": "Dear Mr. [NAME], and Dr. [NAME]",
    "ask Prof. Dr. Anne-Marie MacLeod now": "ask Prof. Dr. [NAME] now",
    "password = hunter2secret": "password = [PASSWORD]",
    "a\n-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----\nb": "a\n[PRIVATE_KEY]\nb",
    None: None,
}
NON_PII_TEXTS = [
    "Released on 2020-01-02 under the General Public License by Thomas College",
    "commit 0123456789abcdef0123456789abcdef, order 20240001234, 999.1.1.1",
    "It cost 12345678 in Northern Ireland",
    "password: required",
]


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    def reversed_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)][::-1]

    def passes_luhn(value: str) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(reversed_digits(value))
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(reversed_digits(value)) <= 19
            and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(reversed_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def reference_votes(
    kind: PiiKind, value: str, preceding_words: list[str], labelers: Labelers
) -> list[int]:
    def matches(pattern: str | None) -> bool:
        return bool(pattern and regex.search(pattern.replace(r"\z", r"\Z"), value))

    def follows_cue(cues: str | None, window_size: int) -> bool:
        return not set((cues or "").lower().split()).isdisjoint(
            preceding_words[-window_size:]
        )

    words = value.split(" ")
    is_listed = matches(kind.listed)
    is_non_pii = matches(kind.harmless)
    if kind.name == "address":
        is_listed = any(word in labelers.streets for word in words)
    elif kind.name == "name":
        is_non_pii = any(
            word in labelers.streets or word in labelers.not_persons for word in words
        )
        is_known = words[-1] in labelers.surnames or any(
            word in labelers.given_names for word in words[:-1] or words
        )
        is_listed = is_known and not is_non_pii
    is_dummy = not matches("[1-9A-Za-z]") or matches("^1234[ -]?5678|xxxx")
    has_cue = follows_cue(
        kind.cues, 1 if kind.name == "name" else labelers.context_words
    )
    return [
        matches(kind.form),
        0,
        -is_dummy,
        is_listed,
        -is_non_pii,
        has_cue,
        -follows_cue("commit order version", 2),
    ]


def reference_added_spans(
    text: str, classifier, buckets: dict[str, int]
) -> list[tuple[str, int, int]]:
    accepted = []
    for kind in LEARNT_KINDS:
        gap_words = [
            regex.findall(r"\p{L}+", gap.lower())
            for gap in regex.split(kind.pattern, text)
        ]
        for match, before, after in zip(
            regex.finditer(kind.pattern, text), gap_words, gap_words[1:]
        ):
            value, votes = match[0], reference_votes(
                kind, match[0], before, classifier.labelers
            )
            is_assignment = bool(re.search(r"""[:=] ?["']?\Z""", text[: match.start()]))
            shape_flags = [
                len(value) >= 16,
                " " in value or "-" in value,
                is_assignment,
            ]
            is_pii = (
                classifier.weights
                @ [*[kind == k for k in KINDS], *votes, *shape_flags, sum(votes) <= 0]
                > 0
            )
            if kind.name == "name" and not any(votes):
                words = [
                    ["", *before][-1],
                    [*after, ""][0],
                    *[value.lower().split()[i] for i in (0, -1)],
                ]
                weights = [
                    row[buckets[word]]
                    for row, word in zip(classifier.word_weights, words)
                ]
                is_pii |= max(sum(weights[:2]), sum(weights[2:])) > math.log(
                    0.98 / 0.02
                )
            accepted += [(kind.name, *match.span())] if is_pii else []
    spans = base_spans(text) + accepted

    def is_superseded_by(span: tuple, other: tuple) -> bool:
        is_contained = other[1] <= span[1] and span[2] <= other[2]
        return is_contained and (
            other[1:] != span[1:] or spans.index(other) < spans.index(span)
        )

    return [
        span
        for span in accepted
        if not any(is_superseded_by(span, other) for other in spans)
    ]


def found_base(row: dict) -> list[tuple[str, int, int]]:
    return [
        (span["kind"], span["start"], span["end"])
        for span in row["spans"]
        if span["base"]
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    return train_span_classifier(
        frame(spark, [doc(1, text) for text in [*REDACTION_CASES, *NON_PII_TEXTS] * 5])
    )


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    expected = np.array([0.95, 0.85, 0.75, 0.65])
    labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 4)) < expected, labels, -labels) * (
        rng.random((20_000, 4)) < 0.7
    )
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(expected, abs=0.02)


def test_base_spans_match_reference_regexes(spark):
    rng = Random(0)
    parts = [
        *"a@..-_+ (é😀\n07",
        "@b.c",
        "255.",
        "256.",
        "1.2.",
        "0001.",
        "+44 ",
        "4111",
        "1111 ",
        "4111111111111111",
    ]
    rows = [doc(doc_id, "".join(rng.choices(parts, k=40))) for doc_id in range(400)] + [
        doc(0, "a@b.c_d@e.f")
    ]
    expected = [base_spans(row["text"]) for row in rows]
    assert (
        list(map(found_base, collect_in_order(find_personal_data(frame(spark, rows)))))
        == expected
    )
    assert len({kind for spans in expected for kind, _, _ in spans}) == 4


def test_handles_long_runs_many_spans_and_edge_cases(spark, classifier):
    runs = [
        "1" * 100_000,
        "1 " * 50_000,
        "+1" + "(" * 100_000,
        "1." * 4 + "a1" * 50_000,
        "Aa " * 5000 + "[at]",
    ]
    rows = [
        doc(1, "a@b" + ".c" * 50_000),
        doc(2, "é a@b.cd " * 5000),
        *[doc(3, run) for run in runs],
        *edge_case_documents(),
    ]
    first, second, *others = map(
        found_base, collect_in_order(find_personal_data(frame(spark, rows), classifier))
    )
    assert first == [("email", 0, 100_003)]
    assert second == [("email", 9 * i + 2, 9 * i + 8) for i in range(5000)]
    assert list(filter(None, others)) == [[("ip", 0, 7)]]


def test_votes_add_spans_and_spare_harmless_lookalikes(spark, classifier):
    rows = [doc(1, text) for text in [*REDACTION_CASES, *NON_PII_TEXTS]]
    redacted = collect_in_order(redact_personal_data(frame(spark, rows), classifier))
    assert [row["text"] for row in redacted] == [
        *REDACTION_CASES.values(),
        *NON_PII_TEXTS,
    ]


def test_added_spans_match_reference_implementation(spark, classifier):
    phrases = [
        *filter(None, REDACTION_CASES),
        *NON_PII_TEXTS,
        "Quon Zabeth",
        "Vell Orrin Tasko",
        "000-000-0000",
        "800-555-0100",
    ]
    parts = phrases + " ".join(phrases).split()
    rng = Random(0)
    texts = [
        " ".join(rng.choices(parts, k=12)).encode("ascii", "ignore").decode()
        for _ in range(300)
    ]
    words = {
        "",
        *" ".join(texts).lower().split(),
        *re.findall("[a-z]+|$", " ".join(texts).lower()),
    }
    words |= {word.rstrip(",.") for word in words}
    buckets_df = spark.createDataFrame(list(zip(words)), "w string").selectExpr(
        "w", f"pmod(hash(w), {WORD_BUCKETS})"
    )
    # Integer weights are unaffected by rounding, and these are large enough to classify some names that get no votes.
    classifier = replace(
        classifier,
        word_weights=np.random.default_rng(0).integers(-2, 5, (4, WORD_BUCKETS)),
    )

    rows = collect_in_order(
        find_personal_data(frame(spark, [doc(1, text) for text in texts]), classifier)
    )
    actual = [
        [
            (span["kind"], span["start"], span["end"])
            for span in row["spans"]
            if not span["base"]
        ]
        for row in rows
    ]
    buckets = dict(buckets_df.collect())
    assert actual == [
        reference_added_spans(text, classifier, buckets) for text in texts
    ]
    assert {kind for spans in actual for kind, _, _ in spans} == {
        kind.name for kind in LEARNT_KINDS
    }


def test_redacts_names_when_training_corpus_has_none(spark, sample_dir):
    classifier = train_span_classifier(
        queries.read_table(spark, sample_dir, "documents")
    )
    test_votes_add_spans_and_spare_harmless_lookalikes(spark, classifier)


def test_classifier_generalizes_to_names_outside_gazetteers(spark):
    rng = Random(0)
    words = [word.capitalize() for word in dict.fromkeys(prose(0, 9000))]
    given_names = words[:1500]
    surnames = words[1500:3000]
    non_names = words[3000:]
    labelers = Labelers(
        given_names[:300],
        [*surnames[:300], "O'Hara", "back\\slash"],
        not_persons={*NON_PERSON_WORDS, "Aston"},
    )
    person_templates = [
        "signed by {} today",
        "so {} said no",
        "we thank {} warmly",
        "dear {} please",
        "it was {} there",
    ]
    non_person_templates = [
        "made in {} today",
        "the {} model sold",
        "fly to {} soon",
        "a new {} opens",
    ]

    def make_example() -> tuple[str, bool]:
        is_person = rng.random() < 0.5
        name = (
            f"{rng.choice(given_names)} {rng.choice(surnames)}"
            if is_person
            else " ".join(rng.sample(non_names, 2))
        )
        flip_context = rng.random() < 0.05
        return (
            rng.choice(
                person_templates if is_person != flip_context else non_person_templates
            ).format(name),
            is_person,
        )

    model = train_span_classifier(
        frame(spark, [doc(1, make_example()[0]) for _ in range(3000)]), labelers
    )
    texts, labels = zip(
        *[make_example() for _ in range(1000)],
        ("x Aston O'Hara y", False),
        ("x Kit O'Hara y", True),
    )
    rows = collect_in_order(
        find_personal_data(frame(spark, [doc(1, text) for text in texts]), model)
    )
    predicted = np.array([bool(row["spans"]) for row in rows])
    labels = np.array(labels)
    unlisted = np.array(
        [
            {"dear", *given_names[:300], *surnames[:300]}.isdisjoint(text.split())
            for text in texts
        ]
    )
    assert (
        labels[predicted].mean() > 0.93
        and predicted[labels].mean() > 0.93
        and predicted[labels & unlisted].mean() > 0.9
    )
    assert (labels & unlisted).sum() > 200 and list(predicted[-2:]) == [False, True]


def test_empty_input_returns_no_rows(spark):
    assert collect_in_order(find_personal_data(frame(spark, []))) == []


def test_query_avoids_python_udfs_and_hashes_base_spans(spark, sample_dir, capsys):
    result_df = queries.personal_data(spark, sample_dir)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)
    texts_by_id = {
        row["doc_id"]: row["text"]
        for row in run_sql("FROM documents", sample_dir).to_pylist()
    }
    for doc_id, *counts, digest, spans in result_df.collect():
        expected = [
            ":".join(map(str, span)) for span in base_spans(texts_by_id.pop(doc_id))
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(
            ",".join(expected).encode()
        ).hexdigest() and spans.startswith(",".join(expected))
    assert not texts_by_id
