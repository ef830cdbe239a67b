"""Test that a load that backfills stored readings scans its feed only once."""

import pytest
from fleetspark.plans.storage import reorganize_live_collection
from tests.support import assert_rows, time_at, write_tables


def test_reorganize_does_not_aggregate_feed_for_time_range(
    spark, tmp_path, store, monkeypatch
):
    feed = [(1, time_at(0), "A"), (2, time_at(1195), "A"), (1, time_at(1196), "A")]
    folder = write_tables(
        tmp_path / "data", device_metrics=[("a", time_at(0), "{}")], sensor_feed=feed
    )
    dataframe_cls = type(spark.range(0))
    original_agg = dataframe_cls.agg

    def guarded_agg(df, *columns):
        assert "received_at" not in df.columns
        return original_agg(df, *columns)

    monkeypatch.setattr(dataframe_cls, "agg", guarded_agg)
    minute_stats_df = reorganize_live_collection(spark, folder, target=store.root)
    assert_rows(
        minute_stats_df, [(time_at(60), 2, 1, 1, 0), (time_at(1200), 1, 1, 1, 1)]
    )
