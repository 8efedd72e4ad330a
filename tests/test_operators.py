from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    expr,
    lit,
    nullifzero,
    repeat,
    spark_partition_id,
    when,
)

from listenhouse import sizes
from listenhouse.operators import bloom
from listenhouse.operators.dedupe import distinct_rows, split_duplicates
from listenhouse.operators.frequent import find_frequent_values
from listenhouse.operators.incremental import prefilter_stored_keys, new_records
from listenhouse.operators.joins import KeySalter, range_partition_hot_keys, lookup_join
from listenhouse.operators.sequences import (
    number_sessions,
    aggregate_preceding_rows,
    build_validity_intervals,
    with_next_listen,
)
from tests.builders import NOON, make_df
from tests.compare import get_physical_plan, rows_of
from tests.settings import settings

BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"
KEYS = st.sampled_from([None, "", "a", "A", "a ", "b"])


@examples(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    batch=st.lists(st.tuples(KEYS, st.integers(0, 3), st.integers(0, 3))),
    held=st.lists(KEYS),
)
def test_new_records_returns_minimum_row_per_new_key(spark, batch, held):
    new_keys = {key for key, *_ in batch} - set(held)
    expected = {
        (key, *min(row[1:] for row in batch if row[0] == key)) for key in new_keys
    }
    batch_df = make_df(spark, "key string, x int, y int", batch)
    stored_df = make_df(spark, "key string", [(key,) for key in held * 40])
    for limit in ("-1", "64", "10m"):
        with settings(spark, {BROADCAST_THRESHOLD_CONF: limit}):
            assert Counter(
                rows_of(new_records(batch_df, stored_df, ["key"]))
            ) == Counter(expected)


def test_prefilter_drops_most_stored_keys_for_small_batch(spark):
    with settings(spark, {BROADCAST_THRESHOLD_CONF: "16k"}):
        filtered = prefilter_stored_keys(
            spark.range(0, 200_000, 200), spark.range(200_000), ["id"]
        )
        assert filtered.filter("id % 200 = 0").count() == 1000
        assert filtered.count() < 1100


def test_bloom_filter_scales_with_batch_up_to_size_limit(spark, monkeypatch):
    batch_df = spark.range(0, 2_000_000, 20)
    stored_df = spark.range(2_000_000)
    with settings(spark, {BROADCAST_THRESHOLD_CONF: "1k"}):
        assert (
            100_000
            <= prefilter_stored_keys(batch_df, stored_df, ["id"]).count()
            < 130_000
        )
        monkeypatch.setattr(bloom, "MOST_BROADCAST_WORDS", 10_000)
        assert "Broadcast" not in get_physical_plan(
            prefilter_stored_keys(batch_df, stored_df, ["id"])
        )


def test_highly_compressed_stored_keys_are_not_broadcast(spark, tmp_path):
    spark.range(2_000_000).select(expr("id div 10000 AS id")).write.parquet(
        f"{tmp_path}/keys"
    )
    new_df = new_records(
        spark.range(190, 210), spark.read.parquet(f"{tmp_path}/keys"), ["id"]
    )
    assert "Broadcast" not in get_physical_plan(new_df)
    assert new_df.count() == 10


@pytest.mark.parametrize(("limit", "kept"), [("16k", 20), ("64", 50_010)])
def test_split_duplicates_isolates_duplicate_keys_when_broadcastable(
    spark, limit, kept
):
    df = spark.range(50_010).withColumn("key", nullifzero(col("id") % 50_000))
    with settings(spark, {BROADCAST_THRESHOLD_CONF: limit}):
        unique_df, candidates_df = split_duplicates(df, ["key"])
        assert distinct_rows(df.union(df.filter("id < 5")), ["key"]).count() == 50_010
    assert unique_df.count() == 50_010 - kept
    assert (candidates_df.columns, candidates_df.count()) == (df.columns, kept)
    assert candidates_df.filter("id % 50000 < 10").count() == 20


@pytest.mark.parametrize("how", ["left", "inner", "left_anti", "left_semi"])
def test_lookup_join_matches_standard_join(spark, either_size, how):
    keys = (
        ["hot"] * 300 + [None] * 200 + ["unknown"] * 200 + [str(n) for n in range(300)]
    )
    df = make_df(
        spark, "key string, n int", [(key, n % 5) for n, key in enumerate(keys)]
    )
    lookup_df = make_df(
        spark,
        "key string, value int",
        [("hot", 1), ("hot", 2), (None, 3), ("7", 4)] * 4,
    )
    assert rows_of(lookup_join(df, lookup_df, ["key"], how)) == rows_of(
        df.join(lookup_df, "key", how)
    )


def test_highly_compressed_lookup_table_is_not_broadcast(spark, tmp_path):
    names_df = spark.range(20_000).withColumn("name", repeat(lit("long "), 1000))
    names_df.write.parquet(f"{tmp_path}/names")
    lookup_df = spark.read.parquet(f"{tmp_path}/names")
    df = spark.range(19_990, 3_000_000)
    assert sizes.is_small(lookup_df)
    joined_df = lookup_join(df, lookup_df, ["id"], "inner")
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert joined_df.count() == 10
    assert "Broadcast" in get_physical_plan(
        lookup_join(df, lookup_df.filter("id < 100"), ["id"])
    )


def test_measure_size_bytes_handles_nested_and_null_values(spark):
    schema = (
        "`a.b` string, lists array<array<binary>>, pairs map<string, struct<x: int>>"
    )
    null_row = (None, None, None)
    full_row = ("é" * 500, [[b"x" * 2000, None], None], {"k" * 4000: (1,)})
    assert sizes.measure_size_bytes(spark.createDataFrame([], schema)) == 0
    assert sizes.measure_size_bytes(spark.createDataFrame([null_row] * 2, schema)) == 64
    assert (
        7000
        < sizes.measure_size_bytes(spark.createDataFrame([full_row], schema))
        < 7200
    )


def test_salting_balances_skewed_key_across_partitions(spark):
    df = spark.range(90_000).withColumn("key", when(col("id") % 3 > 0, col("id")))
    with settings(spark, {"spark.sql.shuffle.partitions": "60"}):
        salter = KeySalter(df, ["key"])
    row_counts = (
        salter.spread(df)
        .repartition(60, *salter.key)
        .groupBy(spark_partition_id())
        .count()
    )
    assert row_counts.agg(F.max("count")).first()[0] < 3 * 90_000 / 60


def test_salting_supports_map_columns_and_narrower_key_type(spark, as_if_large):
    df = spark.range(100).select(
        lit(1).alias("id"), create_map("id", "id").alias("pairs")
    )
    assert lookup_join(df, spark.range(100), ["id"], "inner").count() == 100


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(
    spark, either_size
):
    row_id = col("id")
    value = when(row_id % 50 == 0, -1).when(row_id % 200 == 1, -2).otherwise(row_id)
    [(frequent_value, estimate, total)] = find_frequent_values(
        spark.range(200_000), value, 0.02, 0.005
    ).collect()
    assert (frequent_value, total) == (-1, 200_000)
    assert abs(estimate - 4000) <= 1000


@pytest.fixture
def listens():
    rng = Random(1)
    gaps = [
        timedelta(0),
        timedelta(minutes=7),
        timedelta(minutes=30),
        timedelta(0, 1800, 1),
    ]
    events = set()
    for listener in (1, 2):
        played_at = NOON
        for _ in range(150):
            played_at += rng.choice(gaps)
            events.add((listener, played_at, rng.choice("abc")))
    return sorted(events)


def test_sessions_and_next_listens_span_bucket_boundaries(spark, listens, either_size):
    expected_sessions = []
    expected_next_listens = []
    session_number = 0
    for previous, listen in zip([(None,), *listens], listens):
        if previous[0] == listen[0] and listen[1] - previous[1] <= timedelta(
            minutes=30
        ):
            gap_micros = (listen[1] - previous[1]) // timedelta(microseconds=1)
            expected_next_listens.append((*previous, listen[2], gap_micros))
        else:
            session_number = session_number + 1 if previous[0] == listen[0] else 1
        expected_sessions.append((*listen, session_number))

    df = make_df(
        spark, "listener_id long, played_at timestamp_ntz, track string", listens
    )
    assert rows_of(number_sessions(df)) == expected_sessions
    assert rows_of(with_next_listen(df, "track")) == expected_next_listens


@pytest.mark.parametrize(
    ("how", "expected"), [("max", [None, 5, 5, 5, 7]), ("sum", [0, 5, 5, 8, 15])]
)
def test_running_aggregates_carry_across_buckets(spark, how, expected):
    rows = [("k", n, value) for n, value in enumerate([5, None, 3, 7, 1])]
    df = make_df(spark, "key string, n int, value int", rows)
    totals_df = aggregate_preceding_rows(
        df, ["key"], expr("n div 2"), ["n"], how, df.value, "total"
    )
    assert [total for _, total in rows_of(totals_df.select("n", "total"))] == expected


def test_range_partitioning_splits_hot_key_without_changing_results(spark):
    hot_key_rows = [
        (0, NOON + timedelta(milliseconds=n // 2), f"prefix-{n:04}", n // 7 % 3)
        for n in range(600)
    ]
    other_rows = [
        (n % 300 + 1, NOON + timedelta(seconds=n), f"prefix-{n:04}", 1)
        for n in range(1200)
    ]
    df = make_df(
        spark,
        "listener_id long, played_at timestamp_ntz, id string, n int",
        hot_key_rows + other_rows,
    )

    def collect_results():
        result_dfs = (
            with_next_listen(df, "id"),
            aggregate_preceding_rows(
                df, ["listener_id"], lit(0), ["id"], "sum", df.n, "before"
            ),
            build_validity_intervals(
                df.filter("right(id, 1) % 2 = 0"), "listener_id", "played_at", "n"
            ),
        )
        return list(map(rows_of, result_dfs))

    expected = collect_results()
    with settings(spark, {BROADCAST_THRESHOLD_CONF: "256"}):
        assert collect_results() == expected
        partitions = range_partition_hot_keys(df, ["listener_id"], ["id"]).groupBy(
            "listener_id", "_part"
        )
        assert partitions.count().agg(F.max("count")).first()[0] < 150
