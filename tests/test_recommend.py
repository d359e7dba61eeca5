"""Predictions beat the plain mean, and recommendations follow a group's taste."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from reelhouse import jobs
from tests.conftest import data_dir

RATINGS = "userId long, movieId long, rating double, timestamp long"
BIG = 2**40


def test_predictions_beat_the_mean(spark):
    rows = jobs.rating_predictions(spark, data_dir("sf0.01")).toPandas()
    ratings = spark.read.parquet(data_dir("sf0.01") + "/ratings.parquet").toPandas().dropna(subset=["rating"])
    assert rows["userId"].is_unique and rows.notna().all().all()
    pairs = ratings.groupby(["userId", "movieId"], as_index=False)["rating"].mean()
    learned = pairs.merge(rows[["userId", "movieId"]], how="left", indicator=True).query("_merge == 'left_only'")

    def error(predicted):
        return np.sqrt(np.mean((predicted - rows["actual_rating"]) ** 2))

    assert error(rows["predicted_rating"]) <= 0.95 * error(learned["rating"].mean())
