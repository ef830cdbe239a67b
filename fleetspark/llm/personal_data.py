"""Detect and mask personally identifiable information (PII).

A regular expression finds candidate spans, a validator such as a checksum confirms them, and
context words raise or lower their scores. Every search runs in time linear in the text length.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetspark.llm.frames import map_texts, select_texts

CONTEXT_CHARACTERS = 48
CONTEXT_BONUS = 0.3
CONTEXT_PENALTY = 0.2

_FINDINGS_SCHEMA = (
    "doc_id long, spans array<struct<kind: string, start: int, end: int, score: double>>, "
    "text string"
)
_CONTEXT_WORD = re.compile(r"[^\W\d_]+")
_NON_DIGIT = re.compile(r"[^0-9]")

# Context words suggesting that a nearby number or address is not PII.
_NON_PII_WORDS = frozenset(
    "example invoice isbn order sample serial sku tracking version".split()
)


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn checksum of a payment card number (ISO/IEC 7812)."""
    values = [int(digit) for digit in reversed(digits)]
    doubled = (sum(divmod(2 * value, 10)) for value in values[1::2])
    return (sum(values[::2]) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Validate the mod-97 checksum of an IBAN (ISO 13616)."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _accept_full_match(match: str) -> int:
    return len(match)


def _validate_ip_address(match: str) -> int:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return len(match) * all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _make_digit_validator(
    min_digits: int, max_digits: int, check: Callable[[str], bool] = bool
) -> Callable[[str], int]:
    def validate(match: str) -> int:
        digits = _NON_DIGIT.sub("", match)
        return len(match) * (min_digits <= len(digits) <= max_digits and check(digits))

    return validate


def _validate_iban(match: str) -> int:
    """Return the length of the longest valid prefix, as trailing groups may be ordinary words."""
    groups = match.split(" ")
    for num_groups in range(len(groups), 0, -1):
        iban = "".join(groups[:num_groups])
        if 15 <= len(iban) <= 34 and passes_mod_97(iban):
            return len(iban) + num_groups - 1
    return 0


def _validate_ssn(match: str) -> int:
    area, group, serial = (int(part) for part in match.split("-"))
    return len(match) * (0 < area < 900 and area != 666 and group > 0 and serial > 0)


def _validate_ipv6_address(match: str) -> int:
    """Require a valid address with at least three groups; shorter ones (``a::b``) are often code."""
    try:
        ipaddress.IPv6Address(match)
    except ValueError:
        return 0
    return len(match) * (len(match.replace(":", " ").split()) >= 3)


def _validate_secret_value(match: str) -> int:
    """Reject matches whose value is purely alphabetic."""
    return len(match) * (
        not re.split("[:=]", match, maxsplit=1)[1].strip(" \"'.").isalpha()
    )


class Span(NamedTuple):
    """A PII match from code point ``start`` to ``end`` (exclusive), with a score from 0 to 1."""

    kind: str
    start: int
    end: int
    score: float


class Recognizer(NamedTuple):
    """A detection rule for one kind of PII.

    ``confirm`` returns the valid length of a match, or 0 to reject it. ``score`` is the base score
    before adjusting for ``context`` words. Texts with none of the ``clues`` characters are skipped.
    If the pattern starts with a repeated character class, set ``opening`` to that class so that a
    long run of those characters is tried once rather than from every position.
    """

    kind: str
    pattern: str
    confirm: Callable[[str], int]
    score: float
    context: str
    clues: str = "0123456789"
    opening: str | None = None

    def _matches(self, text: str) -> Iterator[re.Match]:
        """Yield the leftmost non-overlapping matches."""
        regex = re.compile(self.pattern)
        search_regex = (
            re.compile(f"(?<!{self.opening}){self.pattern}") if self.opening else regex
        )
        position = 0
        while match := regex.match(text, position) or search_regex.search(
            text, position
        ):
            yield match
            position = match.end()

    def spans(self, text: str) -> Iterator[Span]:
        """Yield a scored span for each validated match. Rejected matches are not retried."""
        if not any(char in text for char in self.clues):
            return
        for match in self._matches(text):
            if length := self.confirm(match[0]):
                start, end = match.start(), match.start() + length
                left_context = text[max(start - CONTEXT_CHARACTERS, 0) : start]
                context_text = (
                    f"{left_context} {text[end : end + CONTEXT_CHARACTERS]}".lower()
                )
                words = set(_CONTEXT_WORD.findall(context_text))
                score = self.score + CONTEXT_BONUS * (
                    not words.isdisjoint(self.context.split())
                )
                score -= CONTEXT_PENALTY * (not words.isdisjoint(_NON_PII_WORDS))
                yield Span(self.kind, start, end, round(min(max(score, 0.0), 1.0), 2))


_CARD_WORDS = (
    "amex card carte credit debit karte kreditkarte mastercard payment tarjeta visa"
)
_PHONE_WORDS = (
    "call cell fax mobile móvil phone tel telefon telephone teléfono téléphone"
)
_IP_ADDRESS_WORDS = "address adresse client dirección host ip login server"
_SECRET_WORDS = "access api auth bearer credentials key login secret token"

# Documented API key prefixes: AWS, GitHub, Google, Slack, and the "sk" used by many services.
_API_KEY_PATTERN = (
    r"\b(?:A[KS]IA[0-9A-Z]{16}|gh[oprsu]_[0-9A-Za-z]{30,}+|AIza[\w-]{35}|xox[abprs]-[\w-]{10,}+"
    r"|sk[_-][\w-]{20,}+)"
)

# High-confidence patterns that meet the default score threshold regardless of context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
        _accept_full_match,
        score=0.8,
        context="contact correo courriel email kontakt mail write",
        clues="@",
        opening="[A-Za-z0-9._%+-]",
    ),
    Recognizer(
        "ip",
        r"[0-9]+(?:\.[0-9]+){3}",
        _validate_ip_address,
        score=0.7,
        context=_IP_ADDRESS_WORDS,
        opening="[0-9]",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _make_digit_validator(16, 19, passes_luhn),
        0.7,
        _CARD_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _make_digit_validator(8, 15),
        0.7,
        _PHONE_WORDS,
        clues="+",
    ),
)

# Additional patterns. Those with weak or no validation need supporting context to be reported.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _validate_iban,
        score=0.7,
        context="account bank banque compte cuenta iban konto transfer",
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9])++",
        _make_digit_validator(13, 15, passes_luhn),
        0.35,
        _CARD_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        _validate_ssn,
        score=0.5,
        context="security social ssn taxpayer",
        clues="-",
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])"
        r"[0-9]{3}[ .-][0-9]{4}(?![.-]?[0-9])",
        _accept_full_match,
        score=0.35,
        context=_PHONE_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{0,4}+(?![\w:])",
        _validate_ipv6_address,
        score=0.6,
        context=_IP_ADDRESS_WORDS,
        clues=":",
    ),
    Recognizer(
        "api_key",
        _API_KEY_PATTERN,
        _accept_full_match,
        score=0.7,
        context=_SECRET_WORDS,
    ),
    Recognizer(
        "secret",
        r"(?i:passw(?:or)?d|secret|api[_-]?key|token)[\"']? ?[:=] ?[\"']?[^\s\"',;]{6,}+",
        _validate_secret_value,
        score=0.6,
        context=_SECRET_WORDS,
        clues=":=",
    ),
)

RECOGNIZERS = BASE_RECOGNIZERS + EXTENDED_RECOGNIZERS


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += text[position : span.start], f"[{span.kind.upper()}]"
        position = max(position, span.end)
    return "".join(parts) + text[position:]


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the ``doc_id``, detected PII ``spans`` and masked ``text`` for each input row.

    Spans are ordered by recognizer, then start offset. Spans of different kinds may overlap; these
    share one placeholder named after the first, such as ``[EMAIL]``. A null or empty text yields no
    spans and an empty string. Rows are processed independently, regardless of id, with no shuffle.
    Long texts are not truncated, extra columns are ignored, and empty input returns no rows.
    """

    def detect_and_mask(batch: pa.RecordBatch) -> list:
        texts = batch["text"].to_pylist()
        spans_per_text = [
            [
                span
                for recognizer in recognizers
                for span in recognizer.spans(text)
                if span.score >= min_score
            ]
            for text in texts
        ]
        return [
            batch["doc_id"],
            spans_per_text,
            list(map(_mask_spans, texts, spans_per_text)),
        ]

    return map_texts(select_texts(documents), detect_and_mask, _FINDINGS_SCHEMA)
