"""Secret detection and redaction in text, including multi-part credentials.

Matches of strong rules are always reported. A username, endpoint or high-entropy string is
inconclusive on its own, so these weak candidates are reported only when an interval join finds a
complementary match nearby in the same paragraph: an identifier or endpoint paired with a secret.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.llm.tasks import map_texts


@dataclass(frozen=True)
class DetectionRule:
    """A regex for one credential ``role``. The value is its last group, or else the full match."""

    kind: str
    role: str
    pattern: str
    is_weak: bool = False
    min_length: int = 1
    min_entropy: float = 0.0


_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""

# Rule order breaks ties between findings with the same start offset.
RULES = (
    DetectionRule(
        "assign",
        "secret",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        min_length=6,
    ),
    DetectionRule("access", "identifier", r"AKIA[A-Z0-9]{16,}"),
    DetectionRule("hex", "secret", r"[0-9a-f]{24,}"),
    DetectionRule(
        "account",
        "identifier",
        rf"(?i:user(?:_?name|_?id)?|uid|login|(?:client|account|key)_?id){_ASSIGNMENT_PATTERN}([\w.@-]+)",
        is_weak=True,
    ),
    DetectionRule(
        "passphrase",
        "secret",
        rf"""(?:\b|_)(?i:pass(?:word|wd|phrase)?|pwd|pin){_ASSIGNMENT_PATTERN}([^\s"',;\[\]]{{4,}})""",
        is_weak=True,
    ),
    DetectionRule("userinfo", "secret", r"://[\w.%-]+:([^\s/@\[\]]+)@", is_weak=True),
    DetectionRule(
        "random", "secret", r"[A-Za-z0-9+/]{32,}={0,2}", is_weak=True, min_entropy=4.3
    ),
    DetectionRule(
        "endpoint",
        "endpoint",
        r"\b[a-z][a-z0-9+]{1,15}://(?:[^\s/@]+@)?([\w.-]*\w(?::\d+)?)",
        is_weak=True,
    ),
    DetectionRule(
        "host",
        "endpoint",
        rf"(?i:host(?:name)?|server){_ASSIGNMENT_PATTERN}([\w-]+(?:\.[\w-]+)+(?::\d+)?)",
        is_weak=True,
    ),
)
STRONG_KINDS = tuple(rule.kind for rule in RULES if not rule.is_weak)
COMPLEMENTARY_ROLES = {
    "identifier": ("secret",),
    "secret": ("identifier", "endpoint"),
    "endpoint": ("secret",),
}

_PARAGRAPH_BREAK = re.compile(r"\n[ \t\r]*\n")
# Texts that don't match this can be skipped: every finding needs a strong match or a secret.
_PREFILTER_PATTERN = "|".join(
    rule.pattern for rule in RULES if rule.role == "secret" or not rule.is_weak
)
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            **dict.fromkeys(["start", "end", "value_start", "value_end"], pa.int32()),
            "role": pa.string(),
            "linked_roles": pa.list_(pa.string()),
        }
    )
)
_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, value_start: int, value_end: int,"
    " role: string, linked_roles: array<string>>>"
)


class Finding(NamedTuple):
    """A match span and its value span, in code points, plus the complementary roles nearby."""

    kind: str
    start: int
    end: int
    value_start: int
    value_end: int
    role: str
    linked_roles: tuple[str, ...] = ()


def scan_secrets(docs: DataFrame, max_distance: int = 200) -> DataFrame:
    """Add or replace ``secrets`` with each text's findings (see ``Finding``), ordered by start.

    Matches are linked if they are at most ``max_distance`` code points apart with no blank line
    between them. Each text is scanned in full, row by row and without a shuffle, so duplicate rows
    get the same result. A null or empty text has no findings.
    """

    def scan(texts: pa.Array) -> pa.Array:
        findings = [
            find_secrets(text, max_distance) if text else []
            for text in _prefilter_texts(texts)
        ]
        return pa.array(findings, _FINDINGS_ARROW_TYPE)

    return docs.withColumn("secrets", map_texts(F.col("text"), scan, _FINDINGS_SCHEMA))


def redact_secrets(
    docs: DataFrame, max_distance: int = 200, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Redact every value ``scan_secrets`` finds in ``text``, preserving other text and nulls."""

    def redact(texts: pa.Array) -> pa.Array:
        redacted = [
            text
            and _redact_findings(text, find_secrets(text, max_distance), placeholder)
            for text in _prefilter_texts(texts)
        ]
        return pc.coalesce(pa.array(redacted, texts.type), texts)

    return docs.withColumn("text", map_texts(F.col("text"), redact, "string"))


def find_secrets(text: str, max_distance: int) -> list[Finding]:
    """Return all strong matches, plus weak ones within ``max_distance`` of a complementary role."""
    candidates = sorted(_find_candidates(text), key=lambda candidate: candidate.start)
    index_by_role = {
        role: _IntervalIndex(
            [candidate for candidate in candidates if candidate.role == role]
        )
        for role in COMPLEMENTARY_ROLES
    }
    paragraph_offsets = [
        0,
        *(match.end() for match in _PARAGRAPH_BREAK.finditer(text)),
        len(text) + 1,
    ]
    findings = []
    for candidate in candidates:
        next_paragraph = bisect_right(paragraph_offsets, candidate.start)
        low = max(
            candidate.start - max_distance - 1, paragraph_offsets[next_paragraph - 1]
        )
        high = min(candidate.end + max_distance + 1, paragraph_offsets[next_paragraph])
        linked_roles = tuple(
            role
            for role in COMPLEMENTARY_ROLES[candidate.role]
            if index_by_role[role].meets(low, high)
        )
        if linked_roles or candidate.kind in STRONG_KINDS:
            findings.append(candidate._replace(linked_roles=linked_roles))
    return findings


class _IntervalIndex:
    """Index for O(log n) overlap queries. Findings must be sorted by start offset."""

    def __init__(self, findings: list[Finding]):
        self._starts = [finding.start for finding in findings]
        self._furthest_ends = list(
            accumulate((finding.end for finding in findings), max, initial=-1)
        )

    def meets(self, low: int, high: int) -> bool:
        return self._furthest_ends[bisect_left(self._starts, high)] > low


def _find_candidates(text: str) -> Iterator[Finding]:
    """Yield each rule's leftmost non-overlapping matches. Weak rules skip seen value spans."""
    seen_spans = set()
    for rule in RULES:
        for match in re.finditer(rule.pattern, text, re.ASCII):
            value_span = match.span(match.re.groups)
            value = match[match.re.groups]
            if len(value) < rule.min_length or (
                rule.is_weak and value_span in seen_spans
            ):
                continue
            if not rule.min_entropy or _shannon_entropy(value) >= rule.min_entropy:
                seen_spans.add(value_span)
                yield Finding(rule.kind, *match.span(), *value_span, rule.role)


def _shannon_entropy(value: str) -> float:
    """Return the Shannon entropy in bits per character."""
    probabilities = [count / len(value) for count in Counter(value).values()]
    return -sum(p * math.log2(p) for p in probabilities)


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Convert texts to Python strings, with None for those the linear-time prefilter rules out."""
    match_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        texts[row].as_py() if has_match else None
        for row, has_match in enumerate(match_mask)
    ]


def _redact_findings(text: str, findings: list[Finding], placeholder: str) -> str:
    parts, position = [], 0
    for start, end in sorted(
        (finding.value_start, finding.value_end) for finding in findings
    ):
        if start >= position:
            parts += [text[position:start], placeholder]
        position = max(position, end)
    return "".join(parts) + text[position:]
