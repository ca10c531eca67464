from types import SimpleNamespace

import pytest

from carelake.session import SPLIT_BYTES, limit_splits, shared_dir


def _session_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda d: None)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: default), sparkContext=context)


def test_cluster_session_needs_a_shared_checkpoint_dir():
    with pytest.raises(ValueError):
        shared_dir(_session_without_checkpoint_dir("spark://cluster:7077"))


def test_configured_checkpoint_dir_is_used(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


@pytest.mark.parametrize("given, kept", [("134217728b", SPLIT_BYTES), ("256m", SPLIT_BYTES), ("1g", SPLIT_BYTES), ("1m", "1m")])
def test_a_task_reads_a_limited_part_of_a_raw_table(spark, given, kept):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, given)
    try:
        limit_splits(spark)
        assert spark.conf.get(key) == str(kept)
    finally:
        spark.conf.set(key, before)
