"""The current rating of each user for each movie, kept up to date from the ratings topic.

Every micro-batch stores its newest rating per user and movie, and the messages
that hold no rating, in folders named after the batch.  A batch that runs again
after a failure replaces its own folders, so nothing counts twice.  The current
table is the newest of these rows per user and movie; neither the order of
arrival nor the size of batches changes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.files import path_exists
from reelhouse.sources.topics import topic_stream
from reelhouse.streaming.ingest import decode_ratings
from reelhouse.tables.catalog import replace_table

FIELDS = ["userId", "movieId", "rating", "timestamp"]
CHANGES = "userId bigint, movieId bigint, rating double, timestamp bigint, offset bigint, partition int"
QUARANTINED = "partition int, offset bigint, value string"


def is_usable() -> Column:
    """Whether a decoded message holds a rating: all fields are there, and the rating is a number."""
    usable = ~F.isnan("rating")
    for field in FIELDS:
        usable &= F.col(field).isNotNull()
    return F.coalesce(usable, F.lit(False))


def newest(changes: DataFrame) -> DataFrame:
    """One row per user and movie: the latest rating, ties by offset, then partition."""
    state = F.struct("timestamp", "offset", "partition", "rating")
    latest = changes.groupBy("userId", "movieId").agg(F.max(state).alias("latest"))
    return latest.select("userId", "movieId", "latest.rating", "latest.timestamp", "latest.offset", "latest.partition")


def _store_batch(root: str):
    def store(messages: DataFrame, batch: int) -> None:
        place = (F.col("partition").cast("int").alias("partition"), "offset", F.col("value").cast("string").alias("text"), "value")
        rows = decode_ratings(messages.select(*place), keep=("partition", "offset", "text")).persist()
        usable = is_usable()
        valid = newest(rows.where(usable).select(*FIELDS, "offset", "partition"))
        valid.write.mode("overwrite").parquet(f"{root}/changes/batch={batch}")
        unusable = rows.where(~usable).select("partition", "offset", F.col("text").alias("value"))
        unusable.write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch}")
        rows.unpersist()

    return store


def update_current_ratings(spark: SparkSession, root: str, **source) -> tuple[DataFrame, DataFrame]:
    """Take in every new message of the ratings topic, then stop.

    Changes, set-aside messages and the checkpoint live under ``root``; a later
    call with the same ``root`` goes on where this one stopped.  Returns the
    current ratings and the set-aside messages.
    """
    messages = topic_stream(spark, "ratings", **source)
    writer = messages.writeStream.foreachBatch(_store_batch(root)).option("checkpointLocation", f"{root}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    return newest(_stored(spark, f"{root}/changes", CHANGES)).select(*FIELDS), _stored(spark, f"{root}/quarantine", QUARANTINED)


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def store_current_ratings(spark: SparkSession, namespace: str, location: str, **source) -> DataFrame:
    """Update the catalog tables ``current_ratings`` and ``quarantined_ratings`` from the topic; return the first."""
    current, quarantine = update_current_ratings(spark, f"{location}/_stream", **source)
    replace_table(quarantine, f"{namespace}.quarantined_ratings", f"{location}/quarantined_ratings")
    return replace_table(current, f"{namespace}.current_ratings", f"{location}/current_ratings")
