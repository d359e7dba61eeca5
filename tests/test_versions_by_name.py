"""Versioned tables addressed by their catalog name."""

from __future__ import annotations

import pytest

from reelhouse import jobs
from tests.conftest import assert_same_rows, data_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_restored_analytics_equal_the_gold_table(spark):
    source = data_dir("odd")
    restored = jobs.restore_table(spark, source)
    gold = jobs.gold_movie_analytics(spark, source).select(restored.columns)
    assert_same_rows([tuple(r) for r in restored.collect()], [tuple(r) for r in gold.collect()])
    assert jobs.restore_table(spark, source, version=2).count() == 2 * gold.count()
