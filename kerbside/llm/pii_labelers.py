"""Spark SQL expressions for extracting candidate PII spans and computing labeler votes on them.

Patterns use possessive quantifiers and never start inside a run of digits or letters, so matching takes linear time
and constant stack space regardless of run length.
"""

from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

MAX_GAZETTEER_WORDS = 200_000
# Number of hash buckets for each word feature of a name: the previous, next, first and last word.
WORD_BUCKETS = 1 << 16


def let_sql(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan_sql(array_sql: str, combine_template: str) -> str:
    """Return SQL for the running sum or maximum of an array of non-negative numbers, using recursive doubling.

    ``combine_template`` has two ``{}`` placeholders. Appending to an array in ``aggregate`` would take quadratic time.
    """
    step = combine_template.format(
        "own", "coalesce(get(so_far, place - shiftleft(1, doublings)), 0)"
    )
    steps = "sequence(0, int(log2(size(numbers) + 1)))"
    scan = f"aggregate({steps}, numbers, (so_far, doublings) -> transform(so_far, (own, place) -> {step}))"
    return let_sql("numbers", array_sql, scan)


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Default gazetteers: common given names and surnames, street suffixes, and words that indicate a non-person entity.
GIVEN_NAMES = frozenset(
    "Ahmed Alice Ana Andreas Andrew Anna Anthony Antonio Barbara Brian Carlos Carmen Catherine Charles Christopher "
    "Daniel David Elizabeth Emily Emma Fatima Francisco George Hans Helen Isabel Jacques James Jane Jean Jennifer "
    "Jessica John José Joseph Juan Julia Karen Kevin Klaus Laura Linda Lisa Luis Manuel Margaret Maria María Marie "
    "Mary Matthew Michael Michel Mohammed Monika Nancy Nathalie Olivia Patricia Paul Peter Philippe Pierre Priya "
    "Richard Robert Sabine Sarah Sophie Stefan Steven Susan Thomas Ursula Wei William Wolfgang".split()
)
SURNAMES = frozenset(
    "Anderson Becker Bernard Brown Chen Davies Davis Doe Dubois Durand Evans Fernández Fischer Garcia García González "
    "Johnson Jones Kelly Khan Kim Kumar López Martin Martínez Meyer Miller Moore Moreau Müller Murphy Nguyen Patel "
    "Pérez Petit Roberts Rodríguez Sánchez Schmidt Schneider Singh Smith Taylor Thompson Wagner Wang Weber Williams "
    "Wilson Zhang".split()
)
STREET_SUFFIXES = frozenset(
    "Ave Avenue Blvd Boulevard Close Court Crescent Drive Lane Place Rd Road Square St Street Terrace Way".split()
)
NON_PERSON_WORDS = frozenset(
    "Airport Bank College Company Foundation Hospital Inc License Ltd Museum Park School University".split()
)

# Known card number and API key prefixes, and common email top-level domains.
_CARD_PREFIXES = _any_of("4 5[1-5] 2[2-7] 3[457] 6011 62 65")
_API_KEY_PREFIXES = _any_of(
    "AKIA ASIA AIza gh[opsu]_ github_pat_ glpat- sk- [sr]k_live_ xox[abp]-"
)
_EMAIL_TLDS = _any_of("com org net edu gov uk de fr es")
# Titles and other capitalised words that precede a name but are not part of it.
_TITLES = "Doctor Dr Frau Herr Madame Miss Monsieur Mr Mrs Ms Prof Señor Señora"
_NAME_PREFIXES = _any_of(f"{_TITLES} Contact Dear Hello Hi The")

_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN_SUM = (
    "aggregate(transform(split(reverse(digits), ''), (digit, place) -> int(digit) * (1 + place % 2)), 0, "
    "(total, term) -> total + if(term > 9, term - 9, term))"
)
_CAPITALISED = r"\p{Lu}\p{Ll}++"
# Matches everything after the first letter of a name such as Lee, O'Brien, McDonald or Anne-Marie.
_REST_OF_NAME = r"(?:[\x27’]\p{Lu}|a?c\p{Lu})?+\p{Ll}++(?:-\p{Lu}\p{Ll}++)?+"
_NUMBER_START_BOUNDARY = r"(?<![\w.+-])"
_NUMBER_END_BOUNDARY = r"(?![\w-]|\.[0-9])"
_EMAIL_CUES = "e-?mail mail contact write reach"
_PHONE_CUES = "call phone tel telephone mobile cell fax"
_CARD_CUES = "card visa mastercard account iban payment"


class PiiKind(NamedTuple):
    """A kind of PII, with its candidate pattern and labeler rules.

    ``needs`` is a SQL prefilter: ``pattern`` is only evaluated where it is true. ``check`` is a SQL predicate that
    validates ``value``. The ``form``, ``listed`` and ``harmless`` regexes are matched against the value, and ``cues``
    against the preceding words. Names and addresses are looked up in the ``Labelers`` gazetteers instead.
    """

    name: str
    pattern: str
    needs: str = "has_digit"
    check: str | None = None
    form: str | None = None
    listed: str | None = None
    harmless: str | None = None
    cues: str | None = None


# Matches of these kinds are PII if and only if they pass validation. Their votes are still used for training.
BASE_KINDS = [
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="contains(text, '@')",
        form=r"\.[A-Za-z]{2,}+\z",
        listed=rf"(?i)\.{_EMAIL_TLDS}\z",
        harmless="(?i)^(?:info|admin|support|sales|no-?reply)@",
        cues=_EMAIL_CUES,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        check="forall(split(value, '[.]'), part -> double(part) <= 255)",
        form=r"^[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}\z",
        harmless=r"^(?:0|10|127|192\.168|255)\.",
        cues="ip address host client server",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        check=let_sql(
            "digits",
            _DIGITS,
            f"length(digits) BETWEEN 16 AND 19 AND {_LUHN_SUM} % 10 = 0",
        ),
        form=r"^[0-9]{4}(?:[\x20-][0-9]{4}){3}\z",
        listed=rf"^(?=.{{16}}){_CARD_PREFIXES}",
        cues=_CARD_CUES,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        check=f"length({_DIGITS}) BETWEEN 8 AND 15",
        form=r"^\+[1-9][0-9]{0,2}[\x20(.-].{7}",
        listed=r"^\+(?:1|33|34|39|44|49|52|55|61|81|86|91)\b",
        cues=_PHONE_CUES,
    ),
]

# The classifier decides whether matches of these kinds are PII.
LEARNT_KINDS = [
    PiiKind(
        "account",
        rf"{_NUMBER_START_BOUNDARY}(?:[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{3,7}}(?:\x20?[0-9]{{1,3}})?"
        rf"|[0-9]{{4}}(?:[\x20-][0-9]{{4,6}}){{2,3}}|[0-9]{{8,19}}){_NUMBER_END_BOUNDARY}",
        form=r"^[0-9]{4}(?:[\x20-]?[0-9]{4}){3}\z",
        listed="^(?:AT|BE|CH|DE|ES|FR|GB|IT|NL)[0-9]",
        cues=_CARD_CUES,
    ),
    PiiKind(
        "local_phone",
        rf"{_NUMBER_START_BOUNDARY}(?:\([0-9]{{2,5}}\)\x20?|[0-9]{{3,5}}[\x20.-])"
        rf"[0-9]{{3,4}}[\x20.-]?[0-9]{{3,4}}{_NUMBER_END_BOUNDARY}",
        form=r"^(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\z",
        harmless=r"^\(?(?:0?800|888|877|866)",
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "national_id",
        rf"{_NUMBER_START_BOUNDARY}[0-9]{{3}}[\x20-][0-9]{{2}}[\x20-][0-9]{{4}}{_NUMBER_END_BOUNDARY}",
        form="^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
        cues="ssn security insurance tax id",
    ),
    PiiKind(
        "birth_date",
        rf"{_NUMBER_START_BOUNDARY}(?:[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
        rf"|[0-9]{{1,2}}[./][0-9]{{1,2}}[./][0-9]{{4}}){_NUMBER_END_BOUNDARY}",
        cues="born birth birthday dob geboren",
    ),
    PiiKind(
        "address",
        rf"{_NUMBER_START_BOUNDARY}[0-9]{{1,5}}(?:\x20{_CAPITALISED}){{2,4}}",
        cues="address lives living resides deliver ship",
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])[\w-]{20,}+",
        needs="has_digit OR contains(text, '_') OR contains(text, 'AKIA')",
        form=r"^(?=.*[0-9].*)(?=.*[a-z][A-Z])(?=.*[A-Z][0-9]).{32}",
        listed=f"^{_API_KEY_PREFIXES}",
        cues="token key secret password bearer",
    ),
    PiiKind(
        "password",
        r"(?<=[:=\x20\x22\x27])(?<=(?i:password|passwd|passphrase)[\x22\x27]?\x20?[:=]\x20?[\x22\x27]?)"
        r"(?![$<{%]|(?i:none|null|required|string)\b)[^\s\x22\x27]{4,}+",
        needs="text RLIKE '[:=]' AND contains(lower(text), 'pass')",
        form=r"\P{L}.|[0-9]",
        cues="password passwd passphrase",
    ),
    PiiKind(
        "private_key",
        r"-----BEGIN[A-Z\x20]{0,20}PRIVATE\x20KEY[A-Z\x20]{0,6}-----"
        r"(?:(?:[^-]++|-(?!----))*+-----END[A-Z\x20]{0,40}-----|[\r\n\w+/=]*+)",
        needs="contains(text, 'PRIVATE KEY')",
        form=r"-----\s*+[\w+/]",
    ),
    PiiKind(
        "masked_email",
        r"(?<![\w.+-])[\w.+-]++\x20?[\[(]at[\])]\x20?[\w-]++(?:(?:\x20?[\[(]dot[\])]\x20?|\.)[\w-]++)++",
        needs="contains(text, '[at]') OR contains(text, '(at)')",
        form=r"[\[(]dot[\])]",
        listed=rf"\b{_EMAIL_TLDS}\z",
        cues=_EMAIL_CUES,
    ),
    PiiKind(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)(?:{_REST_OF_NAME}(?=\x20\p{{Lu}})(?<!\b{_NAME_PREFIXES})"
        rf"(?:\x20\p{{Lu}}{_REST_OF_NAME}){{1,2}}"
        rf"|(?<=\b{_any_of(_TITLES)}\.?\x20.){_REST_OF_NAME}(?<!\b{_NAME_PREFIXES}))",
        needs="true",
        cues=f"{_TITLES} dear name",
    ),
]
KINDS = BASE_KINDS + LEARNT_KINDS

_PLACEHOLDER = r"(?i)^(?:[^1-9a-z]*+\z|\+?1234[\x20-]?5678)|xxxx"
_NEGATIVE_CUES = "version release build isbn issn doi order invoice serial sku commit checksum sha[0-9]* md5"

LABELERS = [
    "regex_form",
    "regex_check",
    "regex_placeholder",
    "gazetteer",
    "gazetteer_harmless",
    "cue",
    "counter_cue",
]

# Span features the classifier uses in addition to the kind and the votes.
SHAPE_FEATURES = {
    "long": "length(value) >= 16",
    "grouped": r"value RLIKE r'[\x20-]'",
    "assigned": r"before RLIKE r'[:=]\x20?[\x22\x27]?\z'",
}
_NAME_WORDS = [
    r"reverse(regexp_extract(reverse(before), r'\p{L}++', 0))",
    r"regexp_extract(gaps[at + 1], r'\p{L}++', 0)",
    "substring_index(value, ' ', 1)",
    "substring_index(value, ' ', -1)",
]


@dataclass(frozen=True)
class Labelers:
    """Labeler configuration: exact-match gazetteers and the number of preceding ``context_words`` searched for cues.

    Gazetteers are embedded in the query plan as hash sets, so their total size is capped at ``MAX_GAZETTEER_WORDS``.
    """

    given_names: Collection[str] = GIVEN_NAMES
    surnames: Collection[str] = SURNAMES
    streets: Collection[str] = STREET_SUFFIXES
    not_persons: Collection[str] = NON_PERSON_WORDS
    context_words: int = 3

    def __post_init__(self):
        word_count = sum(
            map(len, (self.given_names, self.surnames, self.streets, self.not_persons))
        )
        if word_count > MAX_GAZETTEER_WORDS or self.context_words < 1:
            raise ValueError(
                f"{word_count} words in gazetteers or {self.context_words} of context are out of range"
            )

    def candidates(self) -> str:
        """Return SQL for the array of all candidate spans in the ``text`` column.

        Each candidate has a ``kind`` (an index into ``KINDS``), ``start`` and ``end`` offsets in code points, ``valid``
        (the result of its check), ``votes`` from the ``LABELERS`` (1, -1, or 0 to abstain) and its ``SHAPE_FEATURES``
        (1 or 0). Names also have four hashed ``words``: the previous, next, first and last word.
        """
        candidate_arrays = ", ".join(
            f"if({kind.needs}, {self._matches(kind)}, array())" for kind in KINDS
        )
        return let_sql("has_digit", "text RLIKE '[0-9]'", f"concat({candidate_arrays})")

    def _matches(self, kind: PiiKind) -> str:
        """Return SQL for the candidate spans of one kind.

        Spark returns regex matches without offsets, so offsets are computed as a running sum of match and gap lengths.
        """
        votes = [
            _regex_vote_sql(1, "value", kind.form),
            "if(valid, 1, -1)" if kind.check else "0",
            _regex_vote_sql(-1, "value", _PLACEHOLDER),
            *self._gazetteer_votes(kind),
            _regex_vote_sql(
                1,
                "before",
                _build_cue_pattern(
                    kind.cues, 0 if kind.name == "name" else self.context_words - 1
                ),
            ),
            _regex_vote_sql(-1, "before", _build_cue_pattern(_NEGATIVE_CUES, 1)),
        ]
        shapes = ", ".join(f"int({shape})" for shape in SHAPE_FEATURES.values())
        word_hashes = ", ".join(
            f"pmod(hash(lower({word})), {WORD_BUCKETS})"
            for word in _NAME_WORDS
            if kind.name == "name"
        )
        candidate_struct = (
            f"named_struct('kind', {KINDS.index(kind)}, 'start', ends[at] - length(value), 'end', ends[at], "
            f"'valid', valid, 'votes', array({', '.join(votes)}), 'shapes', array({shapes}), "
            f"'words', CAST(array({word_hashes}) AS ARRAY<INT>))"
        )
        context_pattern = rf"^(?:\P{{L}}*+\p{{L}}++){{0,{self.context_words}}}\P{{L}}*+"
        left_context = (
            f"reverse(regexp_extract(reverse(gaps[at]), r'{context_pattern}', 0))"
        )
        candidate = let_sql(
            "before",
            left_context,
            let_sql("valid", kind.check or "true", candidate_struct),
        )
        end_offsets = prefix_scan_sql(
            "transform(found, (value, at) -> length(gaps[at]) + length(value))",
            "{} + {}",
        )
        with_offsets = let_sql(
            "ends", end_offsets, f"transform(found, (value, at) -> {candidate})"
        )
        candidates = let_sql("gaps", f"split(text, r'{kind.pattern}')", with_offsets)
        matches = f"regexp_extract_all(text, r'{kind.pattern}', 0)"
        return let_sql("found", matches, f"if(size(found) > 0, {candidates}, array())")

    def _gazetteer_votes(self, kind: PiiKind) -> list[str]:
        if kind.name == "address":
            return [f"int({_gazetteer_match_sql('value', self.streets)})", "0"]
        if kind.name == "name":
            is_non_person = _gazetteer_match_sql(
                "value", {*self.not_persons, *self.streets}
            )
            has_given_name = _gazetteer_match_sql(
                "regexp_replace(value, ' [^ ]+$', '')", self.given_names
            )
            has_surname = _gazetteer_match_sql(
                "substring_index(value, ' ', -1)", self.surnames
            )
            return [
                f"int(({has_given_name} OR {has_surname}) AND NOT {is_non_person})",
                f"-int({is_non_person})",
            ]
        return [
            _regex_vote_sql(1, "value", kind.listed),
            _regex_vote_sql(-1, "value", kind.harmless),
        ]


def _gazetteer_match_sql(text_sql: str, gazetteer: Collection[str]) -> str:
    escaped = (
        word.replace("\\", "\\\\").replace("'", "\\'") for word in sorted(gazetteer)
    )
    literals = ", ".join(f"'{word}'" for word in escaped)
    return (
        f"exists(split({text_sql}, ' '), word -> word IN ({literals}))"
        if gazetteer
        else "false"
    )


def _regex_vote_sql(vote: int, text_sql: str, pattern: str | None) -> str:
    return f"if({text_sql} RLIKE r'{pattern}', {vote}, 0)" if pattern else "0"


def _build_cue_pattern(cues: str | None, max_gap_words: int) -> str | None:
    """Build a regex matching text that ends with one of ``cues`` followed by at most ``max_gap_words`` words."""
    return (
        cues
        and rf"(?i)(?<!\p{{L}}){_any_of(cues)}(?:\P{{L}}++\p{{L}}++){{0,{max_gap_words}}}\P{{L}}*+\z"
    )
