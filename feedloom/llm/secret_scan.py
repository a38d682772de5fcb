"""Detect and redact credentials in documents.

Three regexes catch the obvious cases. In addition, assignments are parsed, constants are
propagated, and a literal is reported if it flows into a name that looks sensitive. Both passes are
map-only, and Python only processes the texts that match a vectorised prefilter.
"""

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from feedloom.llm.assignments import Assignment, parse_assignments
from feedloom.llm.batches import map_texts

# This order breaks ties between findings with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "literal")
PATTERN_KINDS = SECRET_KINDS[:3]
MIN_SCORE = 0.5
MASK = "[SECRET]"

# Maps each kind to a regex that captures the secret, and the secret's minimum length.
_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# Confidence that a name holds a credential, given one of its words or two adjacent words joined.
_SENSITIVE_WORDS = {
    1.0: "password passwd passphrase secret apikey accesskey privatekey signingkey masterkey",
    0.9: "token pwd credential credentials authorization bearer encryptionkey licensekey authkey",
    0.7: "pass auth dsn connectionstring sessionid webhook",
    0.55: "key salt cookie signature",
}
_SENSITIVE_WORD_WEIGHTS = {
    word: weight for weight, words in _SENSITIVE_WORDS.items() for word in words.split()
}
# A name ending in one of these holds metadata about a credential, not the credential itself.
_METADATA_WORDS = frozenset(
    "algorithm count dir enabled endpoint env error expiry field file format header hint id label "
    "length limit message method mode name path pattern policy prefix prompt size timeout ttl "
    "type uri url".split()
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_TEMPLATE = re.compile(r"\$?\{[\w.{} ]*\}|\$[A-Za-z_]+")
_PLACEHOLDER = re.compile(
    rf"{_TEMPLATE.pattern}|<.*>|\[.*\]|%.*[%s]|(.)\1*|(?:your|example|dummy|sample)[a-z_\- ]*"
    r"|change_?me|placeholder|redacted|required|optional|undefined|string",
    re.IGNORECASE,
)
_ORDINARY_WORDS = re.compile(r"[^\W\d]+(?:[ .\-]+[^\W\d]+)*+[.!?:]?")
_MIN_LITERAL_LENGTH = 6
# Fraction of an assignment's sensitivity that propagates to each constant it references.
_SCORE_DECAY_PER_HOP = 0.95
# Repeated concatenation can grow values exponentially. This prefix is enough to estimate entropy.
_MAX_PROPAGATED_CHARS = 128

_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "name": pa.string(),
        "score": pa.float64(),
        "lead": pa.int64(),
    }
)
_FINDINGS_SCHEMA = "array<struct<kind string, start long, end long, name string, score double, lead long>>"


class Finding(NamedTuple):
    """A secret spanning code points [`start`, `end`). A literal has the `name` it flows into.

    A regex match begins `lead` code points before the secret, as with `token=` in `token=...`.
    """

    kind: str
    start: int
    end: int
    name: str | None = None
    score: float = 1.0
    lead: int = 0


def name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how likely a snake, camel or kebab case name is to hold a credential."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    bigrams = [first + second for first, second in zip(words, words[1:])]
    if not words or "public" in words:
        return 0.0
    if words[-1] in _METADATA_WORDS:
        return _SENSITIVE_WORD_WEIGHTS.get("".join(words[-2:]), 0.0)
    return max(_SENSITIVE_WORD_WEIGHTS.get(word, 0.0) for word in words + bigrams)


def literal_plausibility(value: str, quoted: bool) -> float:
    """Score from 0 to 1 how much a literal resembles a credential, not prose or a template."""
    if len(value) < _MIN_LITERAL_LENGTH or _PLACEHOLDER.fullmatch(value):
        return 0.0
    if _ORDINARY_WORDS.fullmatch(value) and (
        value[1:].islower() or not quoted or " " in value
    ):
        return 0.55 if quoted else 0.3
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return min(0.5 + entropy / 9, 1.0)


def _score_assignment_values(
    text: str, assignments: list[Assignment]
) -> Iterator[float]:
    """Yield the plausibility of each assigned value, built from literals and earlier constants."""
    values: list[tuple[str, bool]] = []
    for assignment in assignments:
        parts = [
            values[source] for source in assignment.sources if source < len(values)
        ]
        parts += [
            (text[start:end], quoted) for start, end, quoted in assignment.literals
        ]
        value, quoted = "".join(part for part, _ in parts), any(
            quoted for _, quoted in parts
        )
        yield literal_plausibility(value, quoted)
        values.append((value[:_MAX_PROPAGATED_CHARS], quoted))


def _find_sensitive_literals(text: str, min_score: float) -> Iterator[Finding]:
    """Yield literals that flow into sensitive names, propagating scores backwards best-first."""
    assignments = parse_assignments(text)
    plausibilities = list(_score_assignment_values(text, assignments))
    heap: list[tuple[float, int, float, str]] = []

    def enqueue(index: int, sensitivity: float, name: str, inherited: float) -> None:
        if sensitivity >= min_score:
            score = max(sensitivity * plausibilities[index], inherited)
            heapq.heappush(heap, (-score, index, sensitivity, name))

    for index, assignment in enumerate(assignments):
        enqueue(
            index, name_sensitivity(assignment.name), assignment.name, inherited=0.0
        )
    visited = set()
    while heap:
        neg_score, index, sensitivity, name = heapq.heappop(heap)
        if index in visited:
            continue
        visited.add(index)
        for source in assignments[index].sources:
            enqueue(
                source,
                sensitivity * _SCORE_DECAY_PER_HOP,
                name,
                -neg_score * _SCORE_DECAY_PER_HOP,
            )
        for start, end, _ in assignments[index].literals:
            if (
                -neg_score >= min_score
                and start < end
                and not _TEMPLATE.fullmatch(text, start, end)
            ):
                yield Finding("literal", start, end, name, -neg_score)


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    is_match = pc.match_substring_regex(texts, pattern)
    return zip(np.flatnonzero(is_match).tolist(), texts.filter(is_match).to_pylist())


def scan_texts(texts: pa.Array, min_score: float = MIN_SCORE) -> list[list[Finding]]:
    """Return the findings for each text, sorted by start offset and then kind."""
    findings: list[list[Finding]] = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in _PATTERNS.items():
        for row, text in _iter_matching_texts(texts, pattern):
            findings[row] += [
                Finding(kind, *match.span(1), lead=match.start(1) - match.start())
                for match in re.finditer(pattern, text, re.ASCII)
                if len(match[1]) >= min_length
            ]
    for row, text in _iter_matching_texts(texts, "[:=]|</"):
        seen_spans = {(finding.start, finding.end) for finding in findings[row]}
        for literal in _find_sensitive_literals(text, min_score):
            if (literal.start, literal.end) not in seen_spans:
                seen_spans.add((literal.start, literal.end))
                findings[row].append(literal)
    return [
        sorted(row_findings, key=lambda f: (f.start, SECRET_KINDS.index(f.kind), f.end))
        for row_findings in findings
    ]


def find_secrets(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    *,
    text_column: str = "text",
    output: str = "secrets",
) -> DataFrame:
    """Scan each text in full and add its findings as the array column `output`.

    A finding has `kind`, `start`, `end` (code points, exclusive), `name` and `score`. Regex matches
    are leftmost and non-overlapping within their kind, and always score 1. A `literal` scores its
    name's sensitivity times its own plausibility, and is reported at `min_score` or above unless a
    regex matched the same span. Findings with the same start follow the order of `SECRET_KINDS`.
    The span covers only the secret; an `assign` match begins `lead` code points before it.

    A null or empty text gets an empty array. An existing `output` column is replaced; all other
    columns and all rows, including duplicates, are preserved.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(scan_texts(texts, min_score), pa.list_(_FINDING_ARROW_TYPE))

    return docs.withColumn(
        output, map_texts(docs.sparkSession, text_column, scan_batch, _FINDINGS_SCHEMA)
    )


def _mask_findings(text: str, findings: list[Finding]) -> str:
    parts, position = [], 0
    for finding in findings:
        if finding.start >= position:
            parts += [text[position : finding.start], MASK]
        position = max(position, finding.end)
    return "".join(parts) + text[position:]


def redact_secrets(
    docs: DataFrame, min_score: float = MIN_SCORE, *, text_column: str = "text"
) -> DataFrame:
    """Replace each secret that `find_secrets` detects with `MASK`, merging overlapping spans.

    Null texts and texts without secrets are unchanged. All rows and other columns are preserved.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        masked = [
            _mask_findings(texts[row].as_py(), findings) if findings else None
            for row, findings in enumerate(scan_texts(texts, min_score))
        ]
        return pa.array(masked, pa.string())

    redacted = map_texts(docs.sparkSession, text_column, redact_batch, "string")
    return docs.withColumn(text_column, coalesce(redacted, text_column))
