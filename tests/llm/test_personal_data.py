"""Tests for PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import re
from random import Random

from larder.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    passes_luhn,
    passes_mod_97,
)
from larder.llm.queries import personal_data_spans
from larder.llm.spans import build_span_report
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents_df,
    read_sample_rows,
    with_conflicting_columns,
)


def extract_digits(match: str) -> str:
    return "".join(filter(str.isdigit, match))


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_report(doc_id: int, text: str | None) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    serialized_spans = ",".join(
        "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
    )
    counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def collect_pii_matches(spark, texts: list[str]) -> list[list[tuple]]:
    spans = collect_column_by_id(
        find_personal_data(make_documents_df(spark, enumerate(texts))), "spans"
    )
    return [
        [(kind, text[start:end], score) for kind, start, end, score in spans[doc_id]]
        for doc_id, text in enumerate(texts)
    ]


def test_checksums():
    assert (
        passes_luhn("79927398713")
        and passes_luhn("4111111111111111")
        and not passes_luhn("4111111111111112")
    )
    assert passes_mod_97("GB82WEST12345698765432") and not passes_mod_97(
        "GB82WEST12345698765433"
    )


def test_matches_reference_regexes_on_random_texts(spark):
    rng = Random(0)
    fragments = [
        *"..@@+ -_(é🙂a01",
        "b.c",
        "a@b.c",
        "1.2",
        "255.",
        "0256",
        "+49 ",
        " order ",
    ]
    fragments += ["4111 1111", "11111111", "0000"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(5000)),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), (9, texts[9])])
    )
    actual = sorted(
        row[:-1]
        for row in build_span_report(
            find_personal_data(docs_df), list(REFERENCE_RULES)
        ).collect()
    )
    assert actual == sorted(
        reference_report(*row) for row in [*enumerate(texts), (9, texts[9])]
    )
    assert all(any(row[column] for row in actual) for column in range(1, 5))


def test_context_keywords_adjust_confidence_score(spark):
    texts = [
        "Visa 4111 1111 1111 1111",
        "4111-1111-1111-1111",
        "order 4111111111111111",
    ]
    texts += ["Call 030 5550 1234", "030 5550 1234"]
    assert [
        [span[::2] for span in spans] for spans in collect_pii_matches(spark, texts)
    ] == [
        [("card", 0.95)],
        [("card", 0.75)],
        [("card", 0.55)],
        [("local_phone", 0.55)],
        [],
    ]


def test_additional_pii_types_must_pass_validation(spark):
    valid = [
        "BE68 5390 0754 7034 EUR",
        "ssn 219-09-9999",
        "from 2001:db8::ff00:42:8329.",
        "phone +1 (202) 555-0142",
    ]
    invalid = [
        "BE68 5390 0754 7035",
        "666-09-9999",
        "in 2024:10:15",
        "invoice 219-09-9999",
    ]
    assert collect_pii_matches(spark, valid + invalid) == [
        [("iban", "BE68 5390 0754 7034", 0.85)],
        [("ssn", "219-09-9999", 0.7)],
        [("ipv6", "2001:db8::ff00:42:8329", 0.6)],
        [("phone", "+1 (202) 555-0142", 0.9)],
        *[[]] * len(invalid),
    ]


def test_detects_adjacent_numbers(spark):
    (spans,) = collect_pii_matches(
        spark, ["+1 (202) 555-0142 198.51.100.7 4111111111111111"]
    )
    assert [span[:2] for span in spans] == [
        ("adjoining_phone", "+1 (202) 555-0142"),
        ("ip", "198.51.100.7"),
        ("adjoining_card", "4111111111111111"),
    ]


def test_scans_long_repetitive_input_in_linear_time(spark):
    texts = [
        fragment * 300_000 + " @ and ann@example.org at 10.0.0.1"
        for fragment in ["a", "1", "1 ", "a@", "+1("]
    ]
    assert all(
        [span[1] for span in spans] == ["ann@example.org", "10.0.0.1"]
        for spans in collect_pii_matches(spark, texts)
    )


def test_masking(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "🙂 ann@example.org, 10.0.0.1@example.org or +4111 1111 1117.",
        "Version 4.0 costs 12.50",
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    masked_df = mask_personal_data(docs_df)
    assert masked_df.columns == docs_df.columns
    assert collect_column_by_id(masked_df, "text") == dict(
        enumerate([*EDGE_CASE_TEXTS, "🙂 [EMAIL], [EMAIL] or [PHONE].", texts[-1]])
    )
    assert (
        mask_personal_data(docs_df.limit(0)).collect()
        == find_personal_data(docs_df.limit(0)).collect()
        == []
    )


def test_sample_documents_match_reference(spark, sample_dir):
    actual = sorted(
        row[:-1] for row in personal_data_spans(spark, sample_dir).collect()
    )
    assert actual == sorted(
        reference_report(row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir)
    )
