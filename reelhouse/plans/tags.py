"""Tag analytics: which user tags are most widespread, and which genome tags
describe each covered movie best."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.numbers import nan_to_null
from reelhouse.functions.text import normalize_tag
from reelhouse.operators.ranking import top_k


def popular_tags(silver_tags: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` normalised tags applied to the most distinct movies.

    Blank and missing tags are left out.  ``movies`` counts distinct movies,
    ``users`` distinct users and ``uses`` tag rows (repeats included).  Ties
    rank by uses, then by tag text.  Each tag is pre-aggregated per task, so a
    very common tag never gathers its rows in one place.
    """
    tagged = silver_tags.where(F.col("tag_clean").isNotNull() & (F.col("tag_clean") != F.lit("")))
    per_tag = tagged.groupBy(F.col("tag_clean").alias("tag")).agg(
        F.countDistinct("movieId").alias("movies"),
        F.countDistinct("userId").alias("users"),
        F.count(F.lit(1)).alias("uses"),
    )
    order = [F.col("movies").desc(), F.col("uses").desc(), F.col("tag").asc()]
    return top_k(per_tag, order, k).select("position", "tag", "movies", "users", "uses").orderBy("position")


def genome_top_tags(genome_scores: DataFrame, genome_tags: DataFrame, k: int = 10) -> DataFrame:
    """Per movie with genome scores: its ``k`` most relevant genome tags.

    Ranked by relevance, ties by tag id.  Every covered movie has one score per
    genome tag, so each group is bounded by the genome's size; Spark limits each
    group to ``k`` rows before the shuffle.
    """
    w = Window.partitionBy("movieId").orderBy(F.col("relevance").desc(), F.col("tagId").asc())
    ranked = genome_scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(k))
    named = ranked.join(genome_tags.select("tagId", "tag"), "tagId", "left")
    return named.select("movieId", "rank", "tagId", "tag", "relevance")


def genome_tag_coverage(genome_scores: DataFrame, genome_tags: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per genome tag: the movies scored, the movies where the tag's relevance
    reaches ``threshold``, and the mean relevance over the scored movies.

    One pre-aggregated pass over the scores keyed by tag id (the genome has a
    fixed number of tags), then the tag text is joined on.
    """
    per_tag = genome_scores.groupBy("tagId").agg(
        F.countDistinct("movieId").alias("movies_scored"),
        F.countDistinct(F.when(F.col("relevance") >= F.lit(threshold), F.col("movieId"))).alias("movies_relevant"),
        F.avg("relevance").alias("mean_relevance"),
    )
    named = genome_tags.select("tagId", "tag").join(per_tag, "tagId", "left")
    return named.select(
        "tagId",
        "tag",
        F.coalesce(F.col("movies_scored"), F.lit(0)).alias("movies_scored"),
        F.coalesce(F.col("movies_relevant"), F.lit(0)).alias("movies_relevant"),
        "mean_relevance",
    ).orderBy("tagId")


def tag_genre_affinity(silver_tags: DataFrame, movie_genres: DataFrame, k: int = 5) -> DataFrame:
    """For each genre, the ``k`` normalised user tags applied most often to its movies.

    Tags are first counted per movie and tag, so a movie tagged very often
    is reduced inside each task before its rows meet the genre bridge; the
    join then pairs catalog-sized inputs.  Ranked by uses, ties by tag text;
    Spark limits each genre to ``k`` rows before the final shuffle.
    """
    tagged = silver_tags.where(F.col("tag_clean").isNotNull() & (F.col("tag_clean") != F.lit("")))
    per_movie = tagged.groupBy("movieId", F.col("tag_clean").alias("tag")).agg(F.count(F.lit(1)).alias("uses"))
    genres = movie_genres.select("movieId", "genre").distinct()
    per_genre = per_movie.join(genres, "movieId").groupBy("genre", "tag").agg(
        F.sum("uses").cast("bigint").alias("uses"), F.countDistinct("movieId").alias("movies")
    )
    w = Window.partitionBy("genre").orderBy(F.col("uses").desc(), F.col("tag").asc())
    ranked = per_genre.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(k))
    return ranked.select("genre", "rank", "tag", "uses", "movies")


def movie_tag_summary(tags: DataFrame, genome_scores: DataFrame, genome_tags: DataFrame, k: int = 10) -> DataFrame:
    """Per movie, its normalised user tags with their uses, beside its ``k`` most relevant genome tags.

    A text that is only a genome tag has 0 uses; one that is only a user tag has
    no relevance.  Blank tags, and scores that are no number, are left out.
    """
    named = genome_tags.select("tagId", normalize_tag("tag").alias("tag")).where("tag <> ''").dropDuplicates(["tagId"])
    order = Window.partitionBy("movieId").orderBy(F.col("relevance").desc(), "tagId")
    top = (
        genome_scores.where(nan_to_null("relevance").isNotNull())
        .join(named, "tagId")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("movieId", "tag", F.lit(0).cast("bigint").alias("uses"), "relevance")
    )
    used = tags.groupBy("movieId", normalize_tag("tag").alias("tag")).agg(F.count(F.lit(1)).alias("uses")).where("tag <> ''")
    both = used.withColumn("relevance", F.lit(None).cast("double")).unionByName(top)
    return both.groupBy("movieId", "tag").agg(F.sum("uses").alias("uses"), F.max("relevance").alias("relevance"))
