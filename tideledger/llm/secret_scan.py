"""Secret detection and redaction using three fixed regexes and data-flow analysis of literals.

The regexes miss passwords with unusual characters and keys first assigned to a non-sensitive name.
To catch these, each assignment is also scored on the sensitivity of its target name and how closely its
constant value resembles a secret. The score is propagated back to every literal that contributed to the value.
"""

import re
from collections.abc import Iterator
from math import log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tideledger.llm.assignments import Assignment, parse_assignments
from tideledger.llm.tasks import batched_udf

REDACTION = "[SECRET]"
MIN_SCORE = 0.5

# Maps each kind to (regex, minimum secret length). Capture group 1 is the secret.
PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
LITERAL = "literal"

# Name sensitivity weights. The first pattern that matches the name's snake_case form applies.
_NAME_WEIGHTS = [
    (
        r"_(file|path|dir|url|uri|name|id|type|length|len|size|count|limit|label|prompt|field|header|policy|env)_$",
        0.0,
    ),
    (
        r"password|passwd|passphrase|secrets?_|token_|credentials?_|_(pass|pwd|pw|psk)_",
        1.0,
    ),
    (r"(api|access|private|signing|encryption|auth|master|session|license)_?key_", 1.0),
    (r"_(auth|authorization|bearer|salt|cookie|key)_$", 0.55),
]
# Matched against Assignment.outline(), so beyond a value's prefix and suffix it may only test which characters occur.
_PLACEHOLDER_PATTERN = re.compile(
    r"""(?ix) (.)\1* | \[.*\] | <.*> | \$?\{.*\} | %\(?\w*\)?s | (self|this|os|args|config|settings|process)\.[\w.]+
    | (your|my|example|dummy|enter|insert)[\W_].* | change_?me | redacted | password | undefined | required | string"""
)
_WORD_BOUNDARY_PATTERN = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|[\W\d]+")
_MIN_SECRET_LENGTH = 6
_KIND_ORDER = [*PATTERNS, LITERAL]
# Every regex match and assignment contains one of these, so texts without any can be skipped.
_PREFILTER_PATTERN = r"[:=]|</|AKIA|[0-9a-f]{32}"
_FIELD_TYPES = (
    pa.string(),
    pa.int64(),
    pa.int64(),
    pa.int64(),
    pa.string(),
    pa.float64(),
)


class Finding(NamedTuple):
    """The span of a full regex match or literal, as code point offsets with an exclusive end.

    The secret itself begins at ``secret_start``. ``name`` is the assignment target that a literal flows into.
    """

    kind: str
    start: int
    end: int
    secret_start: int
    name: str | None
    score: float


def find_secrets(text: Column | str, min_score: float = MIN_SCORE) -> Column:
    """Return findings for the full text, ordered by start and kind. Null or empty text yields an empty array."""

    def scan_batch(texts: pa.Array) -> pa.Array:
        findings = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(_matches_prefilter(texts)):
            findings[row] = scan_text(texts[row].as_py(), min_score)
        return pa.array(
            findings,
            pa.list_(pa.struct(zip(Finding._fields, _FIELD_TYPES, strict=True))),
        )

    finding_schema = "kind string, start long, end long, secret_start long, name string, score double"
    return batched_udf(scan_batch, f"array<struct<{finding_schema}>>")(text)


def redact_secrets(
    text: Column | str, min_score: float = MIN_SCORE, marker: str = REDACTION
) -> Column:
    """Replace each secret, or group of overlapping secrets, with a single ``marker``. Nulls are preserved."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        mask = _matches_prefilter(texts)
        redacted = [
            _redact_text(text, scan_text(text, min_score), marker)
            for text in texts.filter(mask).to_pylist()
        ]
        return pc.replace_with_mask(texts, mask, pa.array(redacted, texts.type))

    return batched_udf(redact_batch, "string")(text)


def scan_text(text: str, min_score: float = MIN_SCORE) -> list[Finding]:
    """Return each regex's leftmost non-overlapping matches, plus secret literals that no regex captured exactly."""
    findings = [
        Finding(kind, *match.span(), match.start(1), None, 1.0)
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    matched_spans = {(finding.secret_start, finding.end) for finding in findings}
    findings += [
        lit
        for lit in _find_secret_literals(text, min_score)
        if (lit.start, lit.end) not in matched_spans
    ]
    return sorted(
        findings,
        key=lambda finding: (
            finding.start,
            _KIND_ORDER.index(finding.kind),
            finding.end,
        ),
    )


def _find_secret_literals(text: str, min_score: float) -> Iterator[Finding]:
    assignments = parse_assignments(text)
    scored_targets = [
        (_score_assignment(assignment), assignment.name) for assignment in assignments
    ]
    for index, assignment in reversed(list(enumerate(assignments))):
        score, name = scored_targets[index]
        if score > 0 and score >= min_score:
            yield from (
                Finding(LITERAL, start, end, start, name, round(score, 3))
                for start, end in assignment.literals
            )
            for source_index in assignment.sources:
                scored_targets[source_index] = max(
                    scored_targets[source_index], scored_targets[index]
                )


def _score_assignment(assignment: Assignment) -> float:
    weight = _name_weight(assignment.name)
    return weight * _value_weight(assignment) if weight else 0.0


def _name_weight(name: str) -> float:
    snake_case = f"_{_WORD_BOUNDARY_PATTERN.sub('_', name).strip('_').lower()}_"
    return next(
        (weight for pattern, weight in _NAME_WEIGHTS if re.search(pattern, snake_case)),
        0.0,
    )


def _value_weight(assignment: Assignment) -> float:
    """Return 0 for placeholders and very short values; otherwise scale from 0.5 up to 1 at 80 bits of entropy."""
    if len(assignment.value) < _MIN_SECRET_LENGTH or _PLACEHOLDER_PATTERN.fullmatch(
        assignment.outline()
    ):
        return 0.0
    counts = assignment.character_counts()
    length = counts.total()
    entropy_bits = sum(count * log2(length / count) for count in counts.values())
    return min(1.0, 0.5 + entropy_bits / 160)


def _matches_prefilter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False)


def _redact_text(text: str, findings: list[Finding], marker: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (finding.secret_start, finding.end) for finding in findings
    ):
        if start >= cursor:
            parts += [text[cursor:start], marker]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
