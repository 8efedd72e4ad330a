"""Check the scans and shuffles of the core jobs, which determine their cost on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from listenhouse.entities import ALBUM, ARTIST, PLAY, TRACK
from listenhouse.operators.features import with_features
from listenhouse.operators.incremental import new_records
from listenhouse.plans import extract
from listenhouse.sources.dataset import Dataset
from tests.builders import make_df
from tests.compare import get_physical_plan, rows_of
from tests.settings import settings

BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def data(spark, large_sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield Dataset(spark, large_sample)


def get_shuffle_keys(plan):
    """Return the hash partitioning columns of each shuffle, in reverse execution order."""
    shuffles = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return [re.findall(r"(\w+)#", keys) for keys in shuffles]


def get_read_schemas(table_name, plan):
    return re.findall(rf"{table_name}\.parquet.*ReadSchema: (.*)", plan)


def extract_from_dataset(dataset, entity):
    return extract.extract_entity(
        entity, dataset.pages(extract.get_required_fields(entity)), dataset.lookups()
    )


@pytest.mark.parametrize(
    "entity", [ALBUM, ARTIST, PLAY], ids=lambda entity: entity.name
)
def test_flattening_does_not_shuffle(data, entity):
    assert "Exchange" not in get_physical_plan(extract_from_dataset(data, entity))


def test_play_extraction_prunes_name_columns(data):
    [read_schema] = get_read_schemas(
        "history_pages", get_physical_plan(extract_from_dataset(data, PLAY))
    )
    assert "played_at" in read_schema and "name" not in read_schema


def test_feature_join_is_broadcast_below_threshold_and_salted_above(spark, data):
    assert "BroadcastHashJoin" in get_physical_plan(extract_from_dataset(data, TRACK))
    with settings(spark, {BROADCAST_THRESHOLD_CONF: "100k"}):
        plan = get_physical_plan(extract_from_dataset(data, TRACK))
    assert "Broadcast" not in plan
    assert get_shuffle_keys(plan)[0] == ["track_id", "_salt"]


def test_small_feature_join_filters_lookups_before_shuffle(spark, data):
    tracks_df = make_df(
        spark, "track_id string", rows_of(data.lookups().select("id"))[::500]
    )
    expected = rows_of(
        with_features(tracks_df, data.lookups()).select("track_id", "duration_ms")
    )
    with settings(spark, {BROADCAST_THRESHOLD_CONF: "100k"}):
        prefiltered_df = with_features(tracks_df, data.lookups()).select(
            "track_id", "duration_ms"
        )
        assert "BroadcastHashJoin [word" in get_physical_plan(prefiltered_df)
        assert rows_of(prefiltered_df) == expected


def test_load_without_broadcast_reads_only_stored_keys_and_shuffles_once(spark, data):
    with settings(spark, {BROADCAST_THRESHOLD_CONF: "-1"}):
        plan = get_physical_plan(
            new_records(data.staged(PLAY), data.stored(PLAY), PLAY.key)
        )
    assert get_read_schemas(PLAY.table, plan) == ["struct<play_id:string>"]
    assert get_shuffle_keys(plan) == [["play_id"]]
    assert "partial_min" in plan and "Broadcast" not in plan


def test_small_load_filters_stored_keys_before_shuffle(spark, data):
    with settings(spark, {BROADCAST_THRESHOLD_CONF: "100k"}):
        plan = get_physical_plan(
            new_records(data.staged(PLAY), data.stored(PLAY), PLAY.key)
        )
    assert get_shuffle_keys(plan) == [["play_id"], ["word"]]
    assert plan.index("Exchange hashpartitioning(play_id") < plan.index(
        "BroadcastHashJoin [word"
    )


def test_load_date_filter_is_pushed_down_to_scan(data):
    load_date = data.staged(PLAY).agg(F.min("load_date")).first()[0]
    assert f"EqualTo(load_date,{load_date})" in get_physical_plan(
        data.staged_files([PLAY]).read(PLAY, [load_date])
    )
