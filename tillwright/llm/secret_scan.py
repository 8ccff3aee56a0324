"""Detect credentials in text and classify them by how many repositories and owners share each value.

A value copied by many owners is treated as a documentation example. A random-looking value that is
limited to one or very few owners is probably live. Detection only shuffles and stores hashes of
the values.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.columns import ColumnOrName, as_column
from tillwright.llm.batches import apply_batch_udf, apply_scalar_udf
from tillwright.llm.documents import identity, text_or_empty
from tillwright.operators.skew import salted_join
from tillwright.workspace import materialize


class Rule(NamedTuple):
    """A detection rule. Its single capture group is a candidate if it has at least ``min_length`` characters.

    Candidates from a ``certain`` rule are always reported; others are reported only if classified as live.
    """

    kind: str
    pattern: str
    min_length: int
    certain: bool


# Credential patterns. Rule order breaks ties between findings with the same start offset.
RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        True,
    ),
    Rule("access", r"(AKIA[A-Z0-9]+)", 20, True),
    Rule("hex", r"([0-9a-f]{24,})", 24, True),
    Rule("url", r"://[^\s:/@]+:([^\s/@]+)@", 8, False),
    Rule("opaque", r"([A-Za-z0-9+_-]{24,}={0,2})", 24, False),
)

#: Replacement text for each finding status. Markers are never detected as credentials on a rescan.
REDACTION_MARKERS = {"live": "<SECRET>", "weak": "<SECRET>", "example": "<EXAMPLE>"}

_PLACEHOLDER = re.compile(
    r"example|sample|dummy|changeme|your|xxxx|12345678", re.IGNORECASE
)
_DIGIT_RUN = re.compile(r"[0-9]+")
_MIN_BITS_PER_CHARACTER = 3.0
_CANDIDATES_TYPE = "array<struct<start: long, rule: int, end: long, match_start: long, digest: binary, looks_live: boolean>>"


@dataclass(frozen=True)
class OwnershipConfig:
    """Document ownership columns, and the thresholds for classifying a value as a copied example.

    By default, each document is its own repository and its source is the owner. Null counts as a
    distinct owner, or as a distinct repository within its owner.
    """

    repository: ColumnOrName = "doc_id"
    owner: ColumnOrName = "source"
    example_owners: int = 3
    example_repositories: int = 5


def scan_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each input row, with findings sorted by start offset, then rule.

    Each finding has a ``kind``, the value's ``start`` and exclusive ``end`` in code points, counts of the
    ``repositories`` and ``owners`` containing the value, and a ``status``: ``example`` if widely copied,
    otherwise ``live`` if it looks random, otherwise ``weak``. ``match_start`` is the offset of the full
    regex match, which for an assignment is the start of the keyword.

    Texts are scanned in full; null and empty texts have no findings. Rows with null or duplicate ids
    are scanned normally, and duplicate rows do not inflate the repository or owner counts.
    """
    scanned = _scan_candidates(docs, ownership)
    with_findings = scanned.select("identity").join(
        _aggregate_findings(scanned, ownership), "identity", "left"
    )
    return with_findings.select(
        "identity.doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def redact_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return all rows, replacing each ``scan_secrets`` finding in the text with its ``REDACTION_MARKERS`` entry.

    Overlapping findings share one marker. Null texts and texts that match no rule pass through without a shuffle.
    """
    findings = _aggregate_findings(_scan_candidates(docs, ownership), ownership)
    has_match = apply_batch_udf(_matches_any_rule, "boolean", text_or_empty())
    matched_docs = (
        docs.filter(has_match)
        .select(identity(), F.struct("*").alias("row"))
        .join(findings, "identity", "left")
    )
    redacted = F.col("row").withField(
        "text",
        apply_scalar_udf(_redact_text, "string", F.col("row.text"), F.col("findings")),
    )
    return docs.filter(~has_match).union(
        matched_docs.select(redacted.alias("row")).select("row.*")
    )


def looks_live(value: str) -> bool:
    """Return whether a value looks generated: high entropy, digits mixed with letters, and no placeholder word."""
    if (
        len(_DIGIT_RUN.findall(value)) < 2
        or not any(map(str.isalpha, value))
        or _PLACEHOLDER.search(value)
    ):
        return False
    probabilities = [count / len(value) for count in Counter(value).values()]
    return -sum(p * math.log2(p) for p in probabilities) >= _MIN_BITS_PER_CHARACTER


def _scan_candidates(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    owner = as_column(ownership.owner).cast("string").alias("owner")
    repository = as_column(ownership.repository).cast("string").alias("repository")
    candidates = apply_batch_udf(
        _find_candidates, _CANDIDATES_TYPE, text_or_empty()
    ).alias("candidates")
    return materialize(docs.select(identity(), owner, repository, candidates))


def _aggregate_findings(scanned: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    occurrences = scanned.select(
        "identity", "owner", "repository", F.inline("candidates")
    )
    # Aggregate in stages so that each task can pre-aggregate hot keys before the shuffle.
    repos_per_owner = (
        occurrences.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    counts = repos_per_owner.groupBy("digest").agg(
        F.sum("count").alias("repositories"), F.count("*").alias("owners")
    )
    is_example = (F.col("owners") >= ownership.example_owners) & (
        F.col("repositories") >= ownership.example_repositories
    )
    status = (
        F.when(is_example, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("weak")
    )

    with_counts = salted_join(
        occurrences.drop("owner", "repository"),
        counts,
        ["digest"],
        spread_by=["identity"],
    )
    reported = with_counts.withColumn("status", status).filter(
        _get_rule_field("certain") | (F.col("status") == "live")
    )
    kind = _get_rule_field("kind").alias("kind")
    finding = F.struct(
        kind, "start", "end", "repositories", "owners", "status", "match_start"
    )
    sorted_findings = F.sort_array(
        F.collect_set(F.struct("start", "rule", finding.alias("finding")))
    )
    return reported.groupBy("identity").agg(
        sorted_findings["finding"].alias("findings")
    )


def _get_rule_field(field: str) -> Column:
    return F.lit([getattr(rule, field) for rule in RULES])[F.col("rule")]


def _matches_any_rule(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, "|".join(rule.pattern for rule in RULES))


def _find_candidates(texts: pa.Array) -> list[list[tuple]]:
    """Prefilter with Arrow's regex engine, then extract candidate offsets from the few texts that match a rule."""
    candidates = [[] for _ in range(len(texts))]
    for rule_index, rule in enumerate(RULES):
        pattern = re.compile(rule.pattern, re.ASCII)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).to_pylist():
            seen_spans = (
                set()
                if rule.certain
                else {(start, end) for start, _, end, *_ in candidates[row]}
            )
            for match in pattern.finditer(texts[row].as_py()):
                if len(match[1]) >= rule.min_length and match.span(1) not in seen_spans:
                    digest = hashlib.sha256(match[1].encode()).digest()
                    start, end = match.span(1)
                    candidates[row].append(
                        (
                            start,
                            rule_index,
                            end,
                            match.start(),
                            digest,
                            looks_live(match[1]),
                        )
                    )
    return candidates


def _redact_text(text: str, findings: list[dict] | None) -> str:
    parts, cursor = [], 0
    for finding in findings or ():
        if finding["start"] >= cursor:
            parts += [
                text[cursor : finding["start"]],
                REDACTION_MARKERS[finding["status"]],
            ]
        cursor = max(cursor, finding["end"])
    return "".join([*parts, text[cursor:]])
