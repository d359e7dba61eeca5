"""What the ratings topic delivers: message rates, and an alert at each movie's first rating.

Every micro-batch writes its results into a folder named after the batch.  A batch
that runs again after a failure replaces its own folder, so nothing counts twice,
and a later call with the same root goes on where the last one stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.files import path_exists
from reelhouse.sources.topics import topic_stream
from reelhouse.streaming.current import FIELDS, is_usable
from reelhouse.streaming.ingest import decode_ratings

COUNTS = "window_start timestamp, message_count bigint, unusable_count bigint"
ALERTS = "movieId bigint, partition int, offset bigint, userId bigint, rating double, timestamp bigint"


def _consume(spark: SparkSession, root: str, store: Callable[[DataFrame, int], None], **source) -> None:
    """Hand every new message of the ratings topic to ``store``, then stop."""
    writer = topic_stream(spark, "ratings", **source).writeStream.foreachBatch(store)
    writer.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What the batches have written so far."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch bigint").parquet(path)


def message_rates(spark: SparkSession, root: str) -> DataFrame:
    """``window_start, message_count, unusable_count`` as of the last finished batch; can be read while the stream runs."""
    counts = _stored(spark, f"{root}/counts", COUNTS)
    sums = {c: F.sum(c).alias(c) for c in ("message_count", "unusable_count")}
    return counts.groupBy("window_start").agg(*sums.values())


def update_message_rates(spark: SparkSession, root: str, minutes: int = 1, **source) -> DataFrame:
    """Count new messages by the window of ``minutes`` in which they were produced.

    Windows follow each other from 1970-01-01 00:00 UTC on; a message on a boundary
    belongs to the later one.  Each batch stores only its own counts by window and the
    table is their sum, so a message counts in its window however late it comes, and
    no state has to be held for windows that might still change.
    """
    length = minutes * 60
    window = F.timestamp_seconds(F.floor(F.unix_micros("produced") / F.lit(1_000_000 * length)) * length)

    def store(messages: DataFrame, batch: int) -> None:
        rows = decode_ratings(messages.select("value", F.col("timestamp").alias("produced")), keep=("produced",))
        counts = rows.groupBy(window.alias("window_start")).agg(
            F.count(F.lit(1)).alias("message_count"), F.count_if(~is_usable()).alias("unusable_count")
        )
        counts.write.mode("overwrite").parquet(f"{root}/counts/batch={batch}")

    _consume(spark, root, store, **source)
    return message_rates(spark, root)


def update_first_ratings(spark: SparkSession, root: str, **source) -> DataFrame:
    """Raise an alert for every movie whose first usable rating is among the new messages.

    An alert is the message with the lowest offset, in the lowest partition that rates
    the movie in that batch.  Movies with an alert from an earlier batch get no other.
    Returns all alerts: ``movieId, partition, offset, userId, rating, timestamp``.
    """
    path = f"{root}/alerts"

    def store(messages: DataFrame, batch: int) -> None:
        place = (F.col("partition").cast("int").alias("partition"), "offset")
        rows = decode_ratings(messages.select(*place, "value"), keep=("partition", "offset")).where(is_usable())
        first = F.min(F.struct("partition", "offset", *[c for c in FIELDS if c != "movieId"])).alias("first")
        found = rows.groupBy("movieId").agg(first).select("movieId", "first.*")
        if path_exists(spark, path):
            # A repeated batch must not meet the alerts of its own first run.
            found = found.join(_stored(spark, path, ALERTS).where(F.col("batch") < batch).select("movieId"), "movieId", "left_anti")
        found.write.mode("overwrite").parquet(f"{path}/batch={batch}")

    _consume(spark, root, store, **source)
    return _stored(spark, path, ALERTS).select("movieId", "partition", "offset", "userId", "rating", "timestamp")
