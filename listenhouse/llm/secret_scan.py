"""Detect and redact credentials in text.

Three fixed patterns detect secrets by format. Broader patterns match any value in a credential
context, which is then classified by estimated strength: easily guessed values such as `changeme`
or `********` are treated as placeholders, and the rest are reported as secrets.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from listenhouse.llm.guesses import StrengthEstimator

# Secret kinds detected by format alone. Each maps to a regex that captures the value and to
# the value's minimum length.
FIXED_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
PASSWORD_KIND = "password"
KINDS = (*FIXED_PATTERNS, PASSWORD_KIND)
# To bound memory use, longer values are scored in chunks of this length and the scores summed.
SCORING_BATCH_SIZE = 4096

_LABEL = r"(?i:pass(?:word|wd|phrase|code)|pwd|_pass|secret|token|(?:api|access|secret)[_-]?key)"
# Credential contexts, in order: a quoted or unquoted value after a label, a sentence, a
# command-line option, a URL and an Authorization header.
CONTEXT_PATTERNS = (
    rf"""{_LABEL}["']? *(?:=>|:=|[:=]) *(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]+))""",
    r"""(?i:pass(?:word|phrase|code) (?:is|was)):? ["']?([^\s"',;]+)""",
    r"""--(?:password|passwd|token|secret) ["']?([^\s"']+)""",
    r"://[^\s/:@]+:([^\s/@]+)@",
    r"(?i:authorization: *(?:bearer|basic)) ([A-Za-z0-9+/_.=~-]+)",
)
# False positives: code or template references that do not expose the value, and ordinary prose.
INDIRECT_REFERENCE = re.compile(
    r"\$\{.*|\$[A-Z_]+|\{.*|<.*>|\[.*\]|%\(.*|[\w.]+[(\[].*"
)
PLAIN_WORD = re.compile(r"[^\W\d_][^\W\d_A-Z]*[.!?:)]*")
SECRETS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "value_start": pa.int32(),
            "bits": pa.float64(),
            "shape": pa.list_(pa.string()),
        }
    )
)


class Secret(NamedTuple):
    """A detected secret: its span in code points, and its value's strength and segment kinds.

    The value covers the whole span, except for assignments, whose span starts at the label.
    """

    kind: str
    start: int
    end: int
    value_start: int
    bits: float
    shape: list[str]


@dataclass(frozen=True)
class SecretScanner:
    """Secret detector. Context matches must have an estimated strength of at least `least_bits`."""

    least_bits: float = 14.0
    guesser: StrengthEstimator = StrengthEstimator()

    def secrets(self, text: str) -> list[Secret]:
        """Return the secrets in `text`, sorted by start offset and then by `KINDS` order."""
        fixed_secrets = [
            self._priced(kind, text, *match.span(1))._replace(start=match.start())
            for kind, (pattern, min_length) in FIXED_PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        candidate_spans = set(_find_credential_spans(text)) - {
            (secret.value_start, secret.end) for secret in fixed_secrets
        }
        candidates = (
            self._priced(PASSWORD_KIND, text, *span) for span in candidate_spans
        )
        findings = [
            *fixed_secrets,
            *(secret for secret in candidates if secret.bits >= self.least_bits),
        ]
        return sorted(
            findings,
            key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end),
        )

    def scan(self, texts: pa.Array) -> dict[int, list[Secret]]:
        """Return secrets by row index, skipping texts that fail a vectorized regex prefilter."""
        patterns = [pattern for pattern, _ in FIXED_PATTERNS.values()] + list(
            CONTEXT_PATTERNS
        )
        candidate_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, "|".join(patterns))
        )
        return {
            row: self.secrets(texts[row].as_py()) for row in candidate_rows.to_pylist()
        }

    def _priced(self, kind: str, text: str, start: int, end: int) -> Secret:
        total_bits, shape = 0.0, []
        for offset in range(start, end, SCORING_BATCH_SIZE):
            bits, segments = self.guesser.cheapest(
                text[offset : min(offset + SCORING_BATCH_SIZE, end)]
            )
            total_bits += bits
            shape += [segment.kind for segment in segments]
        return Secret(kind, start, end, start, total_bits, shape)


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Return each row's `doc_id` and the `secrets` that `SecretScanner.secrets` finds in its text.

    Null and empty texts have no secrets. Rows are scanned independently without a shuffle, so
    duplicate rows and null ids are preserved. Texts are never truncated, other columns are
    ignored, and empty input returns no rows.
    """

    @arrow_udf(from_arrow_type(SECRETS))
    def scan_batch(texts: pa.Array) -> pa.Array:
        secrets_by_row = scanner.scan(texts)
        return pa.array(
            [secrets_by_row.get(row, []) for row in range(len(texts))], SECRETS
        )

    return docs.select("doc_id", scan_batch(make_valid_utf8("text")).alias("secrets"))


def redacted(
    text: Column | str,
    replacement: str = "[SECRET]",
    scanner: SecretScanner = SecretScanner(),
) -> Column:
    """Replace each secret value with `replacement`, merging overlaps and preserving nulls."""

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        redacted_texts = [None] * len(texts)
        for row, secrets in scanner.scan(texts).items():
            redacted_texts[row] = replacement.join(
                _split_around_secrets(texts[row].as_py(), secrets)
            )
        return pa.array(redacted_texts, pa.string())

    return coalesce(redact(make_valid_utf8(text)), text)


def _find_credential_spans(text: str) -> Iterator[tuple[int, int]]:
    for pattern in CONTEXT_PATTERNS:
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span(match.lastindex)
            is_prose = text[start - 1] == " " and PLAIN_WORD.fullmatch(text, start, end)
            if not is_prose and not INDIRECT_REFERENCE.fullmatch(text, start, end):
                yield start, end


def _split_around_secrets(text: str, secrets: list[Secret]) -> Iterator[str]:
    position = 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start > position or position == 0:
            yield text[position:start]
        position = max(position, end)
    yield text[position:]
