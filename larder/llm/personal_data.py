"""Detect and mask personal data (PII) using regex matching, validation and context-based scoring."""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.spans import SPAN_FIELDS, find_matching_indices
from larder.llm.tasks import (
    Columns,
    repartition_small_input,
    sanitize_text,
    with_kernel_columns,
)

MIN_SCORE = 0.5

# Within this many characters of a span, a supporting word raises its score by the delta and a negative word lowers it.
CONTEXT_CHARS = 40
CONTEXT_SCORE_DELTA = 0.2
NEGATIVE_CONTEXT_WORDS = frozenset(
    "barcode build ean gtin invoice isbn lot order release serial sku tracking version".split()
)
CARD_CONTEXT_WORDS = (
    "amex card carte credit debit karte kreditkarte mastercard payment tarjeta visa"
)
PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)

_WORD = re.compile(r"[^\W\d_]+")
_SPANS_SCHEMA = pa.schema(
    {"spans": pa.list_(pa.struct({**SPAN_FIELDS, "score": pa.float64()}))}
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    ``hint`` is a cheap RE2 prefilter that must match every text containing a valid match. ``confirm`` returns the
    number of valid characters in a match, or 0 to reject it. ``score`` is the base score before context adjustment.
    A fallback recognizer's spans are kept only if spans from earlier recognizers do not fully cover them.
    """

    kind: str
    hint: str
    pattern: str
    confirm: Callable[[str], int]
    score: float
    supporting_words: str
    is_fallback: bool = False


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends with a valid Luhn check digit."""
    values = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    ]
    return sum(value // 10 + value % 10 for value in values) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether an IBAN, given without spaces, has valid mod-97 check digits."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _validate_ip(match: str) -> int:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return (
        len(match)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else 0
    )


def _validate_card(match: str) -> int:
    digits = _extract_digits(match)
    return len(match) if 12 <= len(digits) <= 19 and passes_luhn(digits) else 0


def _validate_phone(match: str) -> int:
    return len(match) if 9 <= len(_extract_digits(match)) <= 15 else 0


def _validate_iban(match: str) -> int:
    """Return the length of the longest valid IBAN prefix, or 0. A trailing short word can look like another group."""
    groups = match.split(" ")
    while len(iban := "".join(groups)) >= 15:
        if len(iban) <= 34 and passes_mod_97(iban):
            return len(" ".join(groups))
        groups.pop()
    return 0


def _validate_ssn(match: str) -> int:
    area, group, serial = map(int, match.split("-"))
    return len(match) if 0 < area < 900 and area != 666 and group and serial else 0


def _validate_ipv6(match: str) -> int:
    try:
        ipaddress.IPv6Address(match)
    except ValueError:
        return 0
    return len(match)


# The leading assertions and possessive quantifiers do not change what matches; they keep the search linear on
# long runs of letters or digits. These four recognizers score high enough to be reported in any context.
BASE_RECOGNIZERS = (
    Recognizer(
        kind="email",
        hint="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirm=len,
        score=0.9,
        supporting_words="contact correo courriel email mail mailto write",
    ),
    Recognizer(
        kind="ip",
        hint=r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        confirm=_validate_ip,
        score=0.7,
        supporting_words="address client host ip login server",
    ),
    Recognizer(
        kind="card",
        hint="[0-9](?:[ -]?[0-9]){11}",
        pattern="[0-9]++(?:[ -][0-9]++)*+",
        confirm=_validate_card,
        score=0.75,
        supporting_words=CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="phone",
        hint=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirm=_validate_phone,
        score=0.7,
        supporting_words=PHONE_CONTEXT_WORDS,
    ),
)

# A local phone number has no checksum, so it starts below MIN_SCORE and needs a supporting word. The fallbacks
# recover card and phone numbers that the base patterns merge with an adjacent number and then reject.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        kind="iban",
        hint="[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        confirm=_validate_iban,
        score=0.85,
        supporting_words="account bank compte cuenta iban konto transfer",
    ),
    Recognizer(
        kind="ssn",
        hint="[0-9]{3}-[0-9]{2}-[0-9]{4}",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirm=_validate_ssn,
        score=0.5,
        supporting_words="security social ssn taxpayer",
    ),
    Recognizer(
        kind="ipv6",
        hint="[0-9A-Fa-f]{4}:[0-9A-Fa-f]{0,4}:",
        pattern=r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}(?![\w:])",
        confirm=_validate_ipv6,
        score=0.6,
        supporting_words="address client host ip ipv login server",
    ),
    Recognizer(
        kind="local_phone",
        hint=r"[0-9](?:[ ().-]{0,2}[0-9]){8}",
        pattern=r"(?<![\w+.(-]|[0-9)] )(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}+(?!\w)",
        confirm=_validate_phone,
        score=0.35,
        supporting_words=PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="adjoining_card",
        hint="[0-9](?:[ -]?[0-9]){12}",
        pattern=r"(?<![\w.])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?!\w)",
        confirm=_validate_card,
        score=0.6,
        supporting_words=CARD_CONTEXT_WORDS,
        is_fallback=True,
    ),
    Recognizer(
        kind="adjoining_phone",
        hint=r"\+[0-9]",
        pattern=r"\+(?:[0-9]{9,15}|[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-][0-9]{4})(?![0-9])",
        confirm=_validate_phone,
        score=0.6,
        supporting_words=PHONE_CONTEXT_WORDS,
        is_fallback=True,
    ),
)
RECOGNIZERS = BASE_RECOGNIZERS + EXTENDED_RECOGNIZERS


def find_personal_data(
    docs_df: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` column with the kind, start, end and score of each PII match in the full ``text``.

    Spans are sorted by start offset, then by recognizer order. Spans of the same kind do not overlap, and a match
    that fails validation is dropped without being rescanned. Null or empty text has no spans. Detection is
    row-wise and needs no shuffle. An existing ``spans`` column is replaced.
    """
    return with_kernel_columns(
        repartition_small_input(docs_df),
        sanitize_text(),
        lambda texts: [_find_spans(texts, recognizers, min_score)],
        _SPANS_SCHEMA,
    )


def mask_personal_data(
    docs_df: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's kind. Everything else, including null text, is unchanged.
    """

    def mask_batch(texts: pa.Array) -> Columns:
        spans_by_row = _find_spans(texts.fill_null(""), recognizers, min_score)
        return [
            [
                _mask_spans(text, spans) if spans else text
                for text, spans in zip(texts.to_pylist(), spans_by_row)
            ]
        ]

    text_col = F.when(F.col("text").isNotNull(), sanitize_text())
    return with_kernel_columns(
        repartition_small_input(docs_df),
        text_col,
        mask_batch,
        pa.schema({"text": pa.string()}),
    )


def _find_spans(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    candidate_indices = find_matching_indices(
        texts, "|".join(recognizer.hint for recognizer in recognizers)
    )
    candidate_texts = texts.take(pa.array(candidate_indices, pa.int64()))
    for recognizer in recognizers:
        for i in find_matching_indices(candidate_texts, recognizer.hint):
            text, row_spans = (
                candidate_texts[i].as_py(),
                spans_by_row[candidate_indices[i]],
            )
            spans = [
                span
                for span in _find_validated_spans(text, recognizer)
                if span.score >= min_score
            ]
            row_spans += (
                _drop_covered_spans(spans, row_spans, len(text))
                if recognizer.is_fallback
                else spans
            )
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def _find_validated_spans(text: str, recognizer: Recognizer) -> Iterator[Span]:
    supporting_words = set(recognizer.supporting_words.split())
    for match in regex.finditer(recognizer.pattern, text):
        if valid_length := recognizer.confirm(match[0]):
            start = match.start()
            end = match.start() + valid_length
            context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
            context_words = set(_WORD.findall(context.lower()))
            delta_sign = bool(context_words & supporting_words) - bool(
                context_words & NEGATIVE_CONTEXT_WORDS
            )
            yield Span(
                recognizer.kind,
                start,
                end,
                min(1.0, round(recognizer.score + delta_sign * CONTEXT_SCORE_DELTA, 2)),
            )


def _drop_covered_spans(
    spans: list[Span], existing_spans: list[Span], text_length: int
) -> list[Span]:
    is_covered = np.zeros(text_length, bool)
    for existing_span in existing_spans:
        is_covered[existing_span.start : existing_span.end] = True
    return [span for span in spans if not is_covered[span.start : span.end].all()]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
