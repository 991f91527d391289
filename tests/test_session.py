"""Cluster settings size the shuffle from the input and keep adaptive execution on."""

from __future__ import annotations

from outletlens.session import MiB, cluster_settings, shared_folder


def test_shuffle_partitions_follow_input_size():
    small = cluster_settings(10 * MiB, total_cores=8)
    big = cluster_settings(100 * 1024 * MiB, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert big["spark.sql.shuffle.partitions"] == str(100 * 1024 // 128)
    assert big["spark.sql.adaptive.enabled"] == "true"
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_shared_folder_uses_the_session_setting(spark):
    folder = shared_folder(spark)
    assert folder and folder == spark.sparkContext.getCheckpointDir()
