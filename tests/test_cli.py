"""The command-line runner."""

from __future__ import annotations

from reelhouse.__main__ import job_names, main
from reelhouse.session import SCALE_SETTINGS
from tests.conftest import data_dir


def test_lists_every_job(capsys):
    main(["--list"])
    lines = capsys.readouterr().out.splitlines()
    listed = [ln.split()[0] for ln in lines]
    assert listed == job_names()
    assert all(len(ln.split(maxsplit=1)) == 2 for ln in lines)
    assert {"top_movies", "build_all_layers", "genre_stats", "popular_tags"} <= set(listed)


def test_runs_a_job_and_stores_it(spark, tmp_path, capsys):
    keys = list(SCALE_SETTINGS) + ["spark.sql.shuffle.partitions"]
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        main(["tier_distribution", data_dir("sf0.001"), "--show", "4", "--shuffle-partitions", "8"])
        assert "rating_tier" in capsys.readouterr().out
        out = str(tmp_path / "genres")
        main(["genre_stats", data_dir("sf0.001"), "--out", out])
        assert spark.read.parquet(out).columns == ["genre", "avg_genre_rating", "total_movies", "total_ratings"]
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
