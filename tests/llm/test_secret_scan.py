"""Tests for secret detection and redaction. All credentials are fake."""

from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listenhouse.llm.guesses import SEGMENT_BITS, StrengthEstimator, character_bits
from listenhouse.llm.secret_scan import SecretScanner, find_secrets, redacted
from tests.compare import rows_of
from tests.llm.corpus import make_documents, random_text

HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "MADEUP7" * 3
PASSWORD_PARTS = [
    "dragon",
    "P@ssw0rd",
    "1987",
    "24.12.1999",
    "qwerty",
    "zaq1",
    "abab",
    "777",
    "x",
    "Q#",
    "é",
]


def scan_text(text):
    return [
        (secret.kind, text[secret.value_start : secret.end])
        for secret in SecretScanner().secrets(text)
    ]


@pytest.mark.parametrize(
    "value, shape",
    [
        ("Dr4g0n1987", ["word", "date"]),
        ("sunshine24.12.1999", ["word", "date"]),
        ("zxcvbnm,./", ["keyboard_walk"]),
        ("k7Qk7Qk7Qk7Q", ["repeat"]),
        ("monkeyx7q9zasdfghjk", ["word", "brute_force", "keyboard_walk"]),
        ("", []),
    ],
)
def test_segments_value_into_patterns(value, shape):
    assert [segment.kind for segment in StrengthEstimator().cheapest(value)[1]] == shape


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(PASSWORD_PARTS), max_size=5).map("".join))
def test_segmentation_minimises_entropy(value):
    estimator = StrengthEstimator()
    patterns = list(estimator.patterns(value))

    @cache
    def min_suffix_bits(start):
        brute_force_ends = range(start + 1, len(value) + 1)
        candidates = [
            (end, sum(map(character_bits, value[start:end])))
            for end in brute_force_ends
        ]
        candidates += [
            (pattern.end, pattern.bits)
            for pattern in patterns
            if pattern.start == start
        ]
        return min(
            (bits + SEGMENT_BITS + min_suffix_bits(end) for end, bits in candidates),
            default=0,
        )

    bits, segments = estimator.cheapest(value)
    assert bits == pytest.approx(min_suffix_bits(0))
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


@pytest.mark.parametrize(
    "text, secrets",
    [
        (f'API_KEY" = "{HEX}"', [("assign", HEX), ("hex", HEX)]),
        (f"x{ACCESS}y {ACCESS[:19]} {HEX[:23]}", [("access", ACCESS)]),
        ("token=token: abcdefg", []),
        ("paſſword=abcdefg", []),
        ("password: changeme", [("assign", "changeme")]),
        ("password = 'k#9v!Qz$2'", [("password", "k#9v!Qz$2")]),
        (
            "passwd=Summer2019!x",
            [("assign", "Summer2019"), ("password", "Summer2019!x")],
        ),
        ("My password is Tr0ub4dor&3, sadly", [("password", "Tr0ub4dor&3")]),
        ("db://app:v8!kq2Zr@example.com/x", [("password", "v8!kq2Zr")]),
        ("run --token 9fJ2kQx71", [("password", "9fJ2kQx71")]),
        ("Authorization: Bearer mZ4.q81Xv", [("password", "mZ4.q81Xv")]),
        ("pwd=changeme pwd=******** pwd=${DB_PASSWORD} pwd=<yours> pwd=read(x)", []),
        ("The password is incorrect. See db://user:password@example.com", []),
    ],
)
def test_scanner_detects_expected_secrets(text, secrets):
    assert scan_text(text) == secrets


def test_spans_are_code_point_offsets_into_full_text(spark):
    long_text = random_text(1, 30_000)
    rows = [
        (1, f"🙂é {HEX}"),
        (2, None),
        (3, ""),
        (4, f"{long_text} pwd=k#9v!Qz$2"),
        (5, long_text),
    ]
    rows += [(None, ACCESS), (1, f"🙂é {HEX}"), (6, HEX * 2000), (7, "a Token: abcdef")]
    result = find_secrets(make_documents(spark, rows)).collect()
    assert Counter(
        (row.doc_id, *(tuple(secret[:3]) for secret in row.secrets)) for row in result
    ) == {
        (1, ("hex", 3, 27)): 2,
        (4, ("password", len(long_text) + 5, len(long_text) + 14)): 1,
        (6, ("hex", 0, 48_000)): 1,
        (7, ("assign", 2, 15)): 1,
        (None, ("access", 0, 25)): 1,
        **dict.fromkeys([(2,), (3,), (5,)], 1),
    }


def test_redaction_replaces_overlapping_spans_once(spark):
    texts = [
        f'a token="{HEX}" b {ACCESS}',
        f"{HEX} passwd=Summer2019!x c",
        "pwd=xxxx",
        "",
        None,
    ]
    assert rows_of(
        make_documents(spark, enumerate(texts)).select("doc_id", redacted("text"))
    ) == [
        (0, 'a token="[SECRET]" b [SECRET]'),
        (1, "[SECRET] passwd=[SECRET] c"),
        *list(enumerate(texts))[2:],
    ]
    assert scan_text('token="[SECRET]" passwd=[SECRET]') == []


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents(spark, [])).collect() == []
