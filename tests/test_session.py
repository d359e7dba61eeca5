"""Session helpers: the shared root, fresh folders and the scale settings."""

from __future__ import annotations

from reelhouse import __version__
from reelhouse.session import SCALE_SETTINGS, configure_for_scale, fresh_dir, shared_root, unique_name


def test_shared_root_follows_the_checkpoint_setting(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")
    assert unique_name("x") != unique_name("x")


def test_scale_settings_apply_to_the_session(spark):
    keys = list(SCALE_SETTINGS) + ["spark.sql.shuffle.partitions"]
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        configure_for_scale(spark, 64)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "64"
        assert all(spark.conf.get(k) == v for k, v in SCALE_SETTINGS.items())
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_version_is_set():
    assert __version__.count(".") == 2
