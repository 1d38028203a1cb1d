"""Session helpers: shuffle sizing from input size and shared storage locations."""

from subscriber_analytics.session import (
    checkpoint_dir, join_path, scale_settings, warehouse_dir,
)

MB = 1024 * 1024


def test_scale_settings_size_partitions_from_input():
    small = scale_settings(10 * MB)
    assert small["spark.sql.shuffle.partitions"] == "200"
    big = scale_settings(100 * 1024 ** 4)
    assert int(big["spark.sql.shuffle.partitions"]) == 409_600
    mid = scale_settings(1024 ** 4)
    assert int(mid["spark.sql.shuffle.partitions"]) == 4096
    assert mid["spark.sql.files.maxPartitionBytes"] == str(256 * MB)


def test_checkpoint_dir_is_the_session_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir(spark) == configured
    assert warehouse_dir(spark)


def test_path_helpers():
    assert join_path("file:/a/b/", "c", "/d") == "file:/a/b/c/d"
