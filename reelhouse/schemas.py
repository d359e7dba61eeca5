"""Declared schemas of the raw inputs and of the topic records.

Every field is nullable and no key is enforced: the inputs are taken as they
come and the jobs state their own null rules.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


MOVIES = _schema(("movieId", LongType()), ("title", StringType()), ("genres", StringType()))
RATINGS = _schema(
    ("userId", LongType()), ("movieId", LongType()), ("rating", DoubleType()), ("timestamp", LongType())
)
TAGS = _schema(("userId", LongType()), ("movieId", LongType()), ("tag", StringType()), ("timestamp", LongType()))
LINKS = _schema(("movieId", LongType()), ("imdbId", LongType()), ("tmdbId", LongType()))
GENOME_TAGS = _schema(("tagId", LongType()), ("tag", StringType()))
GENOME_SCORES = _schema(("movieId", LongType()), ("tagId", LongType()), ("relevance", DoubleType()))

# One record of a message topic, as a broker hands it to a consumer.
TOPIC_RECORD = _schema(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
)

# Tables the stream ingest appends to.
STREAMED_MOVIES = _schema(
    ("movieId", LongType()),
    ("title", StringType()),
    ("genres", StringType()),
    ("genres_array", ArrayType(StringType())),
)
STREAMED_RATINGS = _schema(
    ("userId", LongType()),
    ("movieId", LongType()),
    ("rating", DoubleType()),
    ("timestamp", LongType()),
    ("rating_date", DateType()),
)

RAW_SCHEMAS = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "tags": TAGS,
    "links": LINKS,
    "genome_tags": GENOME_TAGS,
    "genome_scores": GENOME_SCORES,
}
