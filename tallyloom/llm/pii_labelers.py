"""PII candidate span extraction and the labeling functions that vote on the candidates.

A labeler returns 1 for PII, -1 for not PII, or 0 to abstain. Labelers may be noisy and are not weighted in this
module. To extend the detector, add a pattern or a labeler.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import regex

# Rule-based PII kinds. ``(*SKIP)`` does not affect the matches; it only avoids rescanning long runs.
BASE_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)\.[0-9]++\.[0-9]++\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}

# Patterns for possible PII. Their matches are reported only if the span classifier accepts them.
_CAPITALISED_WORD = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,20}"
_BRACKETED_AT = r"[\[(](?:at|AT)[\])]"
_LOOSE_PATTERNS = {
    "email": re.compile(
        rf"\b[\w.+-]{{1,64}} ?{_BRACKETED_AT} ?[\w-]+(?:(?:\.| ?[\[(](?:dot|DOT)[\])] ?)[\w-]+)+"
    ),
    "phone": re.compile(
        r"(?<![\d+-])(?:\(\d{2,5}\) ?|\d{2,5}[ ./-])\d{2,8}(?:[ .-]\d{2,4}){1,3}(?!\d)"
    ),
    "ssn": re.compile(r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"),
    "address": re.compile(rf"(?<![\d.-])\d{{1,5}}(?: {_CAPITALISED_WORD}){{2,3}}\b"),
    "name": re.compile(rf"{_CAPITALISED_WORD}(?= {_CAPITALISED_WORD}\b())"),
}
KINDS = tuple(BASE_PATTERNS | _LOOSE_PATTERNS)

# Standard formats for each kind, and non-PII formats that commonly cause false positives.
_STANDARD_FORMATS = {
    "email": re.compile(r".+[.\]) ][A-Za-z]{2,}"),
    "ip": re.compile(r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.|$)){4}"),
    "card": re.compile(r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5}"),
    "phone": re.compile(
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|0\d(?:[ .]\d\d){4}"
    ),
    "ssn": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
}
_NON_PII_FORMATS = re.compile(
    r"""(?:19|20)\d\d[./-][01]\d[./-][0-3]\d\b.*    # dates
      | [0-3]\d[./-][0-3]\d[./-](?:19|20)?\d\d
      | \d{1,3}(?:[ .]\d{3})+                       # amounts in thousands
      | 97[89][\d-]{10,14}                          # book numbers
      | (\w{1,21})(?:[ .-]?\1)+                     # the same thing over and over""",
    re.VERBOSE,
)

# Gazetteers: common top-level domains, card issuer prefixes, country calling codes, names and street types.
_KNOWN_AFFIXES = {
    "email": re.compile(
        r".*\b(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ca|au|in|jp|br)",
        re.IGNORECASE,
    ),
    "card": re.compile(r"(?:4|5[1-5]|2[2-7]|3[4-8]|6011|62|65).*"),
    "phone": re.compile(
        r"(?:\+|00)(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]).*"
    ),
}
_GIVEN_NAMES = frozenset(
    """adam ahmed alice amy ana andrea andrew anna anne antonio barbara carlos carmen catherine charles claire daniel
    david elena elizabeth emily emma fatima francisco frank george hans helen isabel jacques james jane javier jean
    jennifer jessica john jose josé joseph juan julia jürgen karen klaus laura linda lisa lucia luis manuel maria
    maría marie mark martin mary matthew michael michel mohammed monika nathalie nicolas olivia patricia paul peter
    petra philippe pierre priya richard robert sabine sarah sophie stefan susan thomas wei william wolfgang""".split()
)
_SURNAMES = frozenset(
    """anderson becker bernard brown chen clark davis doe dubois dupont durand fernandez fernández fischer garcia
    garcía gonzalez gonzález harris hoffmann jackson johnson jones khan kim kumar lee leroy lewis lopez lópez martin
    martinez martínez meyer miller moore moreau müller nguyen patel perez pérez petit rodriguez rodríguez sanchez
    sánchez schmidt schneider schulz singh smith taylor thompson wagner wang weber williams wilson zhang""".split()
)
_STREET_TYPES = frozenset(
    "street st avenue ave road rd lane drive boulevard blvd court square terrace way".split()
)
_NAME_STOPWORDS = frozenset(
    """the a an and of to in on at is it for with this that dear hello mr mrs ms dr new north south east west united
    city street road avenue university company inc der die das und ein herr frau le la les des un el los""".split()
)

# Context keywords that typically precede each kind, and keywords that typically precede non-PII numbers.
_CONTEXT_KEYWORDS = {
    "email": frozenset("email mail contact write correo courriel".split()),
    "ip": frozenset("ip host client address login".split()),
    "card": frozenset(
        "card visa mastercard amex credit debit karte kreditkarte carte tarjeta".split()
    ),
    "phone": frozenset(
        "phone tel telephone call mobile cell fax telefon téléphone teléfono".split()
    ),
    "ssn": frozenset("ssn social security taxpayer".split()),
    "address": frozenset(
        "address lives living resides deliver ship adresse dirección".split()
    ),
    "name": frozenset(
        "mr mrs ms dr prof dear name named signed regards patient herr frau mme señor señora".split()
    ),
}
_NEGATIVE_CONTEXT_KEYWORDS = frozenset(
    "version order invoice isbn serial tracking build release section page total sku".split()
)
_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 48, 4
_WORD = re.compile(r"[^\W\d_]+")
_DIGIT = re.compile(r"[0-9]")


@dataclass(frozen=True)
class Candidate:
    """A candidate PII span in a document. Offsets are in code points and ``end`` is exclusive."""

    document: str
    kind: str
    start: int
    end: int
    passes_check: bool | None = None
    """Whether a base pattern match passes validation, making it a base span. None for loose pattern matches."""

    @cached_property
    def text(self) -> str:
        return self.document[self.start : self.end]

    @cached_property
    def words(self) -> list[str]:
        return _WORD.findall(self.text.lower())

    @cached_property
    def words_before(self) -> list[str]:
        left_context = self.document[
            max(self.start - _CONTEXT_CHARACTERS, 0) : self.start
        ]
        return _WORD.findall(left_context.lower())[-_CONTEXT_WORDS:]


def find_candidates(text: str) -> list[Candidate]:
    """Return all base spans and any other candidates that do not overlap them, sorted by start and kind."""
    candidates = {
        (span.start, KINDS.index(span.kind), span.end): span
        for span in _iter_pattern_matches(text)
    }
    base_mask = bytearray(len(text) if candidates else 0)
    for span in filter(lambda span: span.passes_check, candidates.values()):
        base_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    return [
        span
        for _, span in sorted(candidates.items())
        if span.passes_check or base_mask.find(1, span.start, span.end) < 0
    ]


def passes_check(kind: str, text: str) -> bool:
    """Return whether a base pattern match is a valid value for its kind."""
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in text.split(".")
        )
    digits = [int(digit) for digit in reversed(_DIGIT.findall(text))]
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def _iter_pattern_matches(text: str) -> Iterator[Candidate]:
    """Yield loose matches, then base matches. Patterns are skipped if the text lacks their required characters."""
    may_match = dict.fromkeys(KINDS, bool(_DIGIT.search(text))) | {"name": True}
    for kind, pattern in _LOOSE_PATTERNS.items():
        if (
            any(marker in text for marker in ("at]", "at)", "AT]", "AT)"))
            if kind == "email"
            else may_match[kind]
        ):
            # A name's second word is matched with a lookahead, so it can also start the next candidate.
            yield from (
                Candidate(text, kind, match.start(), match.end(pattern.groups))
                for match in pattern.finditer(text)
            )
    for kind, pattern in BASE_PATTERNS.items():
        if "@" in text if kind == "email" else may_match[kind]:
            for match in pattern.finditer(text):
                yield Candidate(text, kind, *match.span(), passes_check(kind, match[0]))


def _fits(patterns: dict[str, re.Pattern], span: Candidate) -> bool:
    return span.kind in patterns and bool(patterns[span.kind].fullmatch(span.text))


def by_check(span: Candidate) -> int:
    return {True: 1, False: -1, None: 0}[span.passes_check]


def by_usual_layout(span: Candidate) -> int:
    return int(_fits(_STANDARD_FORMATS, span))


def by_other_notation(span: Candidate) -> int:
    return -_fits({span.kind: _NON_PII_FORMATS}, span)


def by_digit_count(span: Candidate) -> int:
    min_digits, max_digits = {"card": (12, 19), "phone": (7, 15)}.get(
        span.kind, (0, len(span.text))
    )
    return -(not min_digits <= len(_DIGIT.findall(span.text)) <= max_digits)


def by_known_affix(span: Candidate) -> int:
    return int(not by_digit_count(span) and _fits(_KNOWN_AFFIXES, span))


def by_given_name(span: Candidate) -> int:
    return int(span.kind == "name" and span.words[0] in _GIVEN_NAMES)


def by_last_word(span: Candidate) -> int:
    if span.kind == "address":
        return 1 if span.words[-1] in _STREET_TYPES else -1
    return int(span.kind == "name" and span.words[-1] in _SURNAMES)


def by_common_word(span: Candidate) -> int:
    return -(span.kind == "name" and not _NAME_STOPWORDS.isdisjoint(span.words))


def by_cue(span: Candidate) -> int:
    return int(
        not _CONTEXT_KEYWORDS[span.kind].isdisjoint(
            span.words_before[-2:] if span.kind == "name" else span.words_before
        )
    )


def by_counter_cue(span: Candidate) -> int:
    return -(not _NEGATIVE_CONTEXT_KEYWORDS.isdisjoint(span.words_before[-2:]))


def by_lack_of_cue(span: Candidate) -> int:
    """Vote against bare numbers and unknown capitalised words, which are rarely PII without a context keyword."""
    has_evidence = (
        span.passes_check
        or by_usual_layout(span)
        or by_given_name(span)
        or by_last_word(span) > 0
    )
    return -(not has_evidence and not by_cue(span))


def by_touching_characters(span: Candidate) -> int:
    adjacent_chars = (
        span.document[max(span.start - 1, 0) : span.start]
        + span.document[span.end : span.end + 1]
    )
    return -any(
        character.isalnum() or character in "_/#$" for character in adjacent_chars
    )


REGEX_LABELERS = (by_check, by_usual_layout, by_other_notation, by_digit_count)
GAZETTEER_LABELERS = (by_known_affix, by_given_name, by_last_word, by_common_word)
CONTEXT_LABELERS = (by_cue, by_counter_cue, by_lack_of_cue, by_touching_characters)
LABELERS: tuple[Callable[[Candidate], int], ...] = (
    REGEX_LABELERS + GAZETTEER_LABELERS + CONTEXT_LABELERS
)
