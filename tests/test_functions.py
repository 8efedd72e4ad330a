import hashlib
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from listenhouse.functions import times
from listenhouse.functions.features import in_range
from listenhouse.functions.keys import play_id
from tests.builders import make_df
from tests.settings import settings

RELEASE_DATES = {
    "2020": (date(2020, 1, 1), "year"),
    "0001": (date(1, 1, 1), "year"),
    "2020-7": (date(2020, 7, 1), "month"),
    "2020-07": (date(2020, 7, 1), "month"),
    "2020-2-29": (date(2020, 2, 29), "day"),
    "1582-10-10": (date(1582, 10, 10), "day"),
    "9999-12-31": (date(9999, 12, 31), "day"),
    None: (None, "missing"),
}
BAD_RELEASE_DATES = [
    *(
        "",
        "-",
        "2020-",
        "-05",
        "0000",
        "0000-01-01",
        "20201",
        "202",
        "2020-13",
        "2020-0",
    ),
    *(
        "1900-02-29",
        "1500-02-29",
        "2020-01\n",
        " 2020",
        "٢٠٢٠",
        "2020-01-15T00:00",
        "2020-001",
    ),
]
PLAY_TIMES = {
    "2022-09-11T10:00:00.1Z": datetime(2022, 9, 11, 10, 0, 0, 100000),
    "2022-09-11T10:00:00.000123Z": datetime(2022, 9, 11, 10, 0, 0, 123),
    "2022-9-1t1:2:3.004z": datetime(2022, 9, 1, 1, 2, 3, 4000),
    "2024-03-10T02:30:00.0Z": datetime(2024, 3, 10, 2, 30),
    "0001-01-01T00:00:00.0Z": datetime.min,
    "9999-12-31T23:59:59.999999Z": datetime.max,
}
BAD_PLAY_TIMES = [
    *(
        None,
        "",
        "bad",
        "2022-09-11T10:00:00Z",
        "2022-09-11T10:00:00.Z",
        "2022-09-11T10:00:00.1",
    ),
    *(
        "2022-09-11T10:00:00.1234567Z",
        "2022-09-11T10:00:00.1+00:00",
        "2022-09-11 10:00:00.1Z",
    ),
    *("2022-02-30T10:00:00.1Z", "2022-09-11T24:00:00.0Z", "2022-09-11T10:60:00.1Z"),
    *("2016-12-31T23:59:60.1Z", "0000-01-01T00:00:00.1Z", "2022-09-11T10:00:00.1Z\n"),
]


def apply_functions(spark, values, *functions, kind="string"):
    df = make_df(spark, f"value {kind}", [(value,) for value in values])
    results = df.select(
        "value", *(f(col("value")).alias(f.__name__) for f in functions)
    )
    return {
        value: tuple(rest)
        for value, *rest in map(dict.values, results.toArrow().to_pylist())
    }


def test_partial_release_dates_default_to_period_start(spark):
    expected = RELEASE_DATES | dict.fromkeys(BAD_RELEASE_DATES, (None, "bad"))
    assert (
        apply_functions(spark, expected, times.release_date, times.release_precision)
        == expected
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_play_time_parsing_is_strict_in_any_timezone_and_ansi_mode(spark, zone, ansi):
    expected = PLAY_TIMES | dict.fromkeys(BAD_PLAY_TIMES)
    with settings(
        spark, {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    ):
        actual = apply_functions(spark, expected, times.play_time)
    assert actual == {text: (time,) for text, time in expected.items()}


def test_lenient_parsing_accepts_only_unambiguous_timestamps(spark):
    expected = PLAY_TIMES | {
        "2022-09-11T10:00:00Z": datetime(2022, 9, 11, 10),
        " 2022-09-11 10:00:00.1234567Z\n": datetime(2022, 9, 11, 10, 0, 0, 123456),
        "2022-09-11T01:00:00.5+05:30": datetime(2022, 9, 10, 19, 30, 0, 500000),
        "2024-03-10T02:00:00-00:30": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        None,
        "",
        "2022-09-11T10:00:00",
        "2022-02-30T10:00:00Z",
        "0001-1-1T0:0:0+01:00",
    ]
    expected |= dict.fromkeys(invalid)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual = apply_functions(spark, expected, times.loose_play_time)
    assert actual == {text: (time,) for text, time in expected.items()}


def test_hour_and_month_truncation_ignores_session_timezone(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual = apply_functions(
            spark, timestamps, times.hour_start, times.month_start, kind="timestamp_ntz"
        )
    assert list(actual.values()) == [
        (datetime(2024, 3, 10, 2), date(2024, 3, 1)),
        (datetime(1969, 12, 31, 23), date(1969, 12, 1)),
    ]


def test_play_id_hashes_raw_strings_and_stringifies_nulls(spark):
    typical = ("abc", "2022-09-11T10:00:00.123Z")
    inputs = [typical, (None, "x"), ("é🎵", None), (None, None), ("", " ")]
    df = make_df(spark, "track string, time string", inputs)
    actual = [row[0] for row in df.select(play_id(df.track, df.time)).collect()]
    assert actual == [
        hashlib.md5(f"{track}-{time}".encode()).hexdigest() for track, time in inputs
    ]
    assert actual[0] == "8502036994450679beccebbc72b2674e"


@pytest.mark.parametrize(
    ("feature", "good", "bad"),
    [
        ("energy", [0.0, 1.0], [-0.001, 1.001, float("nan"), float("inf")]),
        ("tempo", [0.001, 1e9], [0.0, float("nan"), float("inf"), float("-inf")]),
        ("key", [-1.0, 11.0], [-2.0, 12.0]),
    ],
)
def test_feature_ranges(spark, feature, good, bad):
    df = make_df(
        spark, f"{feature} double", [(value,) for value in [*good, *bad, None]]
    )
    actual = [row[0] for row in df.select(in_range(feature)).collect()]
    assert actual == [True] * len(good) + [False] * len(bad) + [None]
