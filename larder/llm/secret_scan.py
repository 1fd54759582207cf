"""Incremental secret scanning over every version of every file.

Each version's text is a blob, identified by its SHA-256. A ledger records which rule versions have scanned which
blobs and stores the findings as offsets only. Each run scans only the (blob, rule version) pairs missing from the
ledger, so unchanged files, copies and reverts only need hashing, and changing a rule reruns only that rule.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from larder.llm.spans import SPAN_FIELDS, find_matching_indices
from larder.llm.tasks import Columns, map_batches, sanitize_text
from larder.operators.skew import join_lookup
from larder.scratch import materialize
from larder.sources.table import Table, TableSpec

_LEDGER_SCHEMA = pa.schema(
    {
        "blob": pa.binary(),
        "rule_versions": pa.list_(pa.int64()),
        "findings": pa.list_(pa.struct({"rule_version": pa.int64(), **SPAN_FIELDS})),
    }
)
LEDGER = TableSpec("corpus", "secret_ledger", from_arrow_schema(_LEDGER_SCHEMA))


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for detecting secrets. The pattern must be valid in both RE2 and Python.

    If the pattern has a group named ``value``, a match whose value is shorter than ``min_value`` is dropped.
    """

    kind: str
    pattern: str
    min_value: int = 0

    @property
    def version(self) -> int:
        """A hash of the rule definition, so that any edit triggers a rescan."""
        digest = hashlib.sha256(
            f"{self.kind}\n{self.min_value}\n{self.pattern}".encode()
        ).digest()
        return int.from_bytes(digest[:8], "big", signed=True)

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the (start, end) offsets of the leftmost non-overlapping matches, filtered by ``min_value``."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if not self.min_value or len(match["value"]) >= self.min_value
        ]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[a-z0-9+/_.=-]+)""",
        6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Published formats of common keys and tokens.
EXTENDED_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]{11,31}-----)?",
    ),
    SecretRule("web_token", r"\beyJ[\w-]{8,500}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]{1,100}:[^\s/@]{3,100}@"),
    SecretRule("github_token", r"\b(?:gh[opsur]_[A-Za-z0-9]{36,}|github_pat_\w{40,})"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
)
RULES = BASE_RULES + EXTENDED_RULES


def open_ledger(spark: SparkSession, path: str) -> Table:
    """Open the ledger table at ``path``, which need not exist yet. Each run's entries are committed atomically."""
    return Table(spark, path, LEDGER)


def scan_secrets(
    versions: DataFrame,
    ledger: Table,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Update the ledger and return each row's ``keys``, hex-encoded ``blob`` hash and detected ``spans``.

    ``keys`` are the columns that locate a ``text``, such as path and revision; their values may be null or
    duplicated. Other columns are ignored. Null text is treated as empty. Spans are sorted by start, then rule order.
    """
    rule_versions = F.lit([rule.version for rule in rules]).cast("array<long>")
    hashed = versions.select(
        F.struct(*keys).alias("keys"),
        F.xxhash64(*keys).alias("place"),
        F.unhex(F.sha2(sanitize_text(), 256)).alias("blob"),
        sanitize_text().alias("text"),
    )
    locations = materialize(hashed.drop("text"))
    unscanned = materialize(
        _find_unscanned_blobs(locations, ledger.read(), rule_versions)
    )
    if not unscanned.isEmpty():
        # Include "place" in the join key to avoid skew on heavily duplicated blobs; only one location matches.
        pending = (
            hashed.drop("keys")
            .join(unscanned, ["blob", "place"])
            .dropDuplicates(["blob", "place"])
        )
        ledger.append(
            map_batches(pending, lambda batches: _scan(batches, rules), _LEDGER_SCHEMA)
        )

    joined = join_lookup(
        locations,
        materialize(_aggregate_findings(ledger.read(), rule_versions)),
        ["blob"],
        spread_by=["place"],
    )
    return joined.select(
        "keys.*",
        F.lower(F.hex("blob")).alias("blob"),
        F.coalesce("spans", F.array()).alias("spans"),
    )


def _find_unscanned_blobs(
    locations: DataFrame, ledger_entries: DataFrame, rule_versions: Column
) -> DataFrame:
    """Return the blobs that still need scanning, each with its missing rule versions and one source location."""
    blobs = locations.groupBy("blob").agg(F.min("place").alias("place"))
    scanned = ledger_entries.groupBy("blob").agg(
        F.flatten(F.collect_list("rule_versions")).alias("seen")
    )
    missing = F.array_except(rule_versions, F.coalesce("seen", F.array())).alias(
        "rule_versions"
    )
    return (
        blobs.join(scanned, "blob", "left")
        .select("blob", "place", missing)
        .where(F.size("rule_versions") > 0)
    )


def _scan(
    batches: Iterator[pa.RecordBatch], rules: Sequence[SecretRule]
) -> Iterator[Columns]:
    for batch in batches:
        findings: list[list[tuple]] = [[] for _ in range(batch.num_rows)]
        pending_versions = batch["rule_versions"].flatten()
        parent_indices = pc.list_parent_indices(batch["rule_versions"])
        for version, rule in {rule.version: rule for rule in rules}.items():
            row_indices = parent_indices.filter(pc.equal(pending_versions, version))
            texts = batch["text"].take(row_indices)
            for i in find_matching_indices(texts, rule.pattern):
                findings[row_indices[i].as_py()] += [
                    (version, rule.kind, *span) for span in rule.spans(texts[i].as_py())
                ]
        yield batch["blob"], batch["rule_versions"], findings


def _aggregate_findings(ledger_entries: DataFrame, rule_versions: Column) -> DataFrame:
    """Return the sorted ``spans`` of each blob that has findings for any of ``rule_versions``."""
    findings = ledger_entries.select("blob", F.inline("findings"))
    ranked = findings.withColumn(
        "rank", F.array_position(rule_versions, F.col("rule_version"))
    )
    sorted_findings = F.array_sort(
        F.collect_set(F.struct("start", "rank", F.struct(*SPAN_FIELDS).alias("span")))
    )
    return (
        ranked.where(F.col("rank") > 0)
        .groupBy("blob")
        .agg(sorted_findings["span"].alias("spans"))
    )
