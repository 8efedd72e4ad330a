from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import col

from listenhouse.entities import PLAY
from listenhouse.plans.load import load
from listenhouse.sketches import estimates, queries
from listenhouse.sketches.screening import IdBloomFilter
from listenhouse.sources.dataset import Dataset
from tests.builders import staged
from tests.compare import rows_of, select


@pytest.fixture(params=["large_sample", "awkward_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, folder):
    sql = "SELECT DISTINCT play_id, play_id IN (SELECT play_id FROM fct_plays) FROM staged_plays"
    exact = sorted(select(folder, sql))
    approx = rows_of(queries.screen_new_plays(spark, folder))
    assert [play_id for play_id, _ in approx] == [play_id for play_id, _ in exact]
    is_stored, might_contain = (
        np.array([flag for _, flag in rows]) for rows in (exact, approx)
    )
    assert might_contain[is_stored].all()
    assert might_contain[~is_stored].mean() < 0.015


def test_bloom_filter_uses_under_four_bytes_per_row(spark, large_sample):
    warehouse = Dataset(spark, large_sample).sandbox(PLAY)
    IdBloomFilter(warehouse, PLAY).refresh()
    files = warehouse.table("summary_fct_plays").read().inputFiles()
    size_bytes = sum(Path(urlparse(file).path).stat().st_size for file in files)
    assert size_bytes < 4 * warehouse.table(PLAY.table).read().count()


def test_bloom_filter_includes_newly_appended_ids(spark, warehouse):
    bloom_filter = IdBloomFilter(warehouse, PLAY)
    batch_df = staged(spark, PLAY, [("a",), ("b",), ("c",)])
    for num_loaded, play_id in enumerate("ab", start=1):
        load(PLAY, staged(spark, PLAY, [(play_id,)]), warehouse)
        flags = [
            might_contain for _, might_contain in rows_of(bloom_filter.screen(batch_df))
        ]
        assert flags == [True] * num_loaded + [False] * (3 - num_loaded)


def test_approx_artist_audience_is_close_to_exact_counts(spark, folder):
    sql = """SELECT artist.id, count(*), count(DISTINCT listener_id)
             FROM items WHERE artist.id IS NOT NULL GROUP BY 1 ORDER BY 1"""
    exact = select(folder, sql)
    approx = rows_of(queries.approx_artist_audience(spark, folder))
    assert [row[:2] for row in approx] == [row[:2] for row in exact]
    assert [row[2] for row in approx] == pytest.approx(
        [row[2] for row in exact], rel=0.04
    )


def test_approx_rolling_distinct_tracks_are_close_to_exact_counts(spark, folder):
    sql = """WITH heard AS (SELECT DISTINCT played_at::DATE AS day, track_id FROM fct_plays
                            WHERE track_id IS NOT NULL)
             SELECT d.day, count(*) FILTER (h.day = d.day), count(DISTINCT track_id)
             FROM (SELECT DISTINCT day FROM heard) d
             JOIN heard h ON h.day BETWEEN d.day - 27 AND d.day GROUP BY 1 ORDER BY 1"""
    exact = select(folder, sql)
    approx = rows_of(queries.approx_rolling_track_variety(spark, folder))
    assert [row[0] for row in approx] == [row[0] for row in exact]
    np.testing.assert_allclose(
        [row[1:] for row in approx], [row[1:] for row in exact], rtol=0.04
    )


def test_daily_sketches_from_overlapping_batches_support_date_range_queries(
    spark, sample, warehouse
):
    plays_df = Dataset(spark, sample).stored(PLAY)
    table = warehouse.table("daily_tracks")
    estimates.update_daily_track_sketches(table, plays_df.filter(col("play_id") < "a"))
    sketches_df = estimates.update_daily_track_sketches(
        table, plays_df.filter(col("play_id") > "5")
    )
    sql = "SELECT count(DISTINCT track_id) FROM fct_plays WHERE played_at::TEXT LIKE '2023-05%'"
    [(exact,)] = select(sample, sql)
    approx = estimates.estimate_variety_between(
        sketches_df, date(2023, 5, 1), date(2023, 5, 31)
    )
    assert approx == pytest.approx(exact, rel=0.04)
    assert (
        estimates.estimate_variety_between(
            sketches_df, date(1990, 1, 1), date(1990, 1, 2)
        )
        == 0
    )
    assert sketches_df.count() == sketches_df.select("play_date").distinct().count()


def test_approx_frequent_tracks_finds_all_heavy_hitters_within_error_bound(
    spark, folder
):
    sql = (
        "SELECT track_id, count(*) FROM fct_plays WHERE track_id IS NOT NULL GROUP BY 1"
    )
    exact = dict(select(folder, sql))
    approx = rows_of(queries.approx_frequent_tracks(spark, folder))
    total = sum(exact.values())
    assert {row[0] for row in approx} >= {
        t for t, count in exact.items() if count >= 0.005 * total
    }
    for track_id, estimate, total_rows in approx:
        assert exact[track_id] >= 0.004 * total and total_rows == total
        assert abs(estimate - exact[track_id]) <= 0.001 * total


def test_approx_quantiles_are_within_rank_error_bound(spark, folder, either_size):
    sql = """SELECT date_trunc('month', played_at)::DATE, feature, list(value ORDER BY value)
             FROM fct_plays JOIN (
                 SELECT track_id, feature, max(value) AS value
                 FROM dim_tracks UNPIVOT (value FOR feature IN (tempo, energy, valence))
                 WHERE isfinite(value) GROUP BY ALL) USING (track_id)
             WHERE played_at IS NOT NULL GROUP BY ALL"""
    exact = {(month, feature): values for month, feature, values in select(folder, sql)}
    approx = rows_of(queries.approx_feature_quantiles(spark, folder))
    assert [row[:3] for row in approx] == [
        (*key, p) for key in sorted(exact) for p in (10, 50, 90)
    ]
    for month, feature, percentile, count, value in approx:
        values, tolerance = exact[month, feature], 0.002 * count + 1
        min_rank = values.index(value) + 1
        assert count == len(values)
        assert (
            min_rank - tolerance
            <= count * percentile / 100
            <= min_rank + values.count(value) - 1 + tolerance
        )
