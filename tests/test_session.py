"""Session helpers: the shared checkpoint folder and per-run folder names."""

from __future__ import annotations

from callboard.session import RECOMMENDED_CONF, checkpoint_root, unique_folder


def test_checkpoint_root_reads_the_session(spark):
    root = checkpoint_root(spark)
    assert root
    expected = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == expected


def test_unique_folders_do_not_collide():
    names = {unique_folder("/shared/work/", "reports") for _ in range(100)}
    assert len(names) == 100
    assert all(name.startswith("/shared/work/reports-") for name in names)


def test_recommended_settings_keep_adaptive_execution_and_skew_handling():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
