from types import SimpleNamespace

import pytest

from datalathe.runtime import (
    checkpoint_root,
    collect_bounded,
    scratch_path,
    session_settings,
)


def make_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_checkpoint_root_uses_configured_dir():
    assert (
        checkpoint_root(make_stub_session("yarn", "hdfs:///shared")) == "hdfs:///shared"
    )


def test_checkpoint_root_has_no_local_fallback_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(make_stub_session("yarn", None))


def test_scratch_paths_are_unique_and_under_checkpoint_root(spark):
    first = scratch_path(spark, "x")
    second = scratch_path(spark, "x")
    assert first != second and first.startswith(checkpoint_root(spark))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_settings_are_restored_after_an_error(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "some.flag": "on"}
    ):
        raise KeyError
    assert spark.conf.getAll == original_conf
