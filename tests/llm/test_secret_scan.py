"""Tests that each blob is scanned for secrets once per rule version. All credentials are synthetic."""

import hashlib
import re
from random import Random

import pytest

from larder.llm.queries import scan_secret_spans
from larder.llm.secret_scan import (
    BASE_RULES,
    LEDGER,
    SecretRule,
    open_ledger,
    scan_secrets,
)
from larder.llm.spans import build_span_report
from tests.building import SimulatedJobFailure
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents_df,
    read_sample_rows,
    with_conflicting_columns,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
LEAKED_SECRET = "password = hunter22"


def reference_report(doc_id: int, text: str | None) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    serialized_spans = ",".join(
        "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
    )
    counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


@pytest.fixture
def ledger(spark, tmp_path):
    return open_ledger(spark, str(tmp_path / "ledger"))


def scan_history(spark, ledger, history: list[tuple], rules=BASE_RULES) -> list[tuple]:
    versions_df = spark.createDataFrame(
        history, "path string, revision int, text string"
    )
    scanned_rows = scan_secrets(
        versions_df, ledger, ["path", "revision"], rules
    ).collect()
    assert len(scanned_rows) == len(history)
    return sorted(
        (row.path or "", row.revision, span.kind)
        for row in scanned_rows
        for span in row.spans
    )


def test_matches_reference_regexes_on_random_texts(spark, ledger, as_if_huge):
    rng = Random(0)
    fragments = [
        *"\"' :==é🙂x",
        "Token",
        "to\u212aen",
        "ſecret",
        "API_KEY",
        "passwd",
        "AKIA",
        "ABCDEFG7",
        "0123456789ab",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(4000)),
    ]
    texts += [LEAKED_SECRET] * 2000 + ["token " * 200_000 + LEAKED_SECRET]
    rows = [*enumerate(texts), (9, texts[9]), (9, LEAKED_SECRET)]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    actual = build_span_report(
        scan_secrets(docs_df, ledger), list(REFERENCE_RULES)
    ).collect()
    assert sorted(row[:-1] for row in actual) == sorted(
        reference_report(*row) for row in rows
    )
    assert all(any(row[column] for row in actual) for column in range(1, 4))
    assert ledger.read().count() == len({text or "" for text in texts})


def test_scans_only_new_blobs_and_rule_versions(spark, ledger):
    history = [
        ("app.cfg", 1, LEAKED_SECRET),
        ("app.cfg", 2, "clean"),
        ("copy.cfg", 1, LEAKED_SECRET),
    ]
    assert scan_history(spark, ledger, history) == [
        ("app.cfg", 1, "assign"),
        ("copy.cfg", 1, "assign"),
    ]

    history += [("app.cfg", 3, LEAKED_SECRET), (None, 1, LEAKED_SECRET)]
    assert len(scan_history(spark, ledger, history)) == 4 and ledger.last_batch() == 1

    history += [("new.cfg", 1, "ab" * 12)]
    assert ("new.cfg", 1, "hex") in scan_history(spark, ledger, history)
    assert [len(entry.rule_versions) for entry in ledger.read_batch(2).collect()] == [3]

    stricter_rule = SecretRule("hex", "[0-9a-f]{32,}")
    assert ("new.cfg", 1, "hex") not in scan_history(
        spark, ledger, history, [*BASE_RULES[:2], stricter_rule]
    )
    assert [entry.rule_versions for entry in ledger.read_batch(3).collect()] == [
        [stricter_rule.version]
    ] * 3
    assert "hunter22" not in str(ledger.read().collect())


@pytest.mark.parametrize("after_writing", [False, True])
def test_retry_after_failed_scan_is_idempotent(spark, ledger, stop_at, after_writing):
    stop_at(LEDGER, after_writing)
    with pytest.raises(SimulatedJobFailure):
        scan_history(spark, ledger, [("app.cfg", 1, LEAKED_SECRET)])
    assert scan_history(spark, ledger, [("app.cfg", 1, LEAKED_SECRET)]) == [
        ("app.cfg", 1, "assign")
    ]
    assert ledger.read().count() == 1


def test_detects_additional_secret_types(spark, ledger):
    secrets = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n-----END RSA PRIVATE KEY-----",
        "web_token": f"eyJ{'x' * 10}.eyJ{'y' * 10}.{'z' * 20}",
        "bearer": "Bearer " + "x" * 20,
        "url_password": "://ann:made-up@",
        "github_token": "ghp_" + "x" * 36,
        "slack_token": "xoxb-" + "x" * 12,
        "google_key": "AIza" + "x" * 35,
        "stripe_key": "sk_live_" + "x" * 24,
    }
    docs_df = make_documents_df(
        spark, enumerate(f"é {text} é" for text in secrets.values())
    )
    actual = collect_column_by_id(scan_secrets(docs_df, ledger), "spans")
    assert actual == {
        doc_id: [(kind, 2, 2 + len(text))]
        for doc_id, (kind, text) in enumerate(secrets.items())
    }


def test_empty_history_returns_no_findings(spark, ledger):
    assert scan_history(spark, ledger, []) == []


def test_sample_documents_match_reference(spark, sample_dir):
    actual = sorted(row[:-1] for row in scan_secret_spans(spark, sample_dir).collect())
    assert actual == sorted(
        reference_report(row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir)
    )
