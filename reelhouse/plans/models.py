"""SQL models: a silver movie-ratings model and a gold per-genre model.

The models are SQL text run by Spark.  The silver model means "every catalog
movie left-joined to its raw ratings, grouped by movie"; it is written here
with the aggregation first.  Joining raw ratings before grouping would shuffle
every rating by movie id and send a blockbuster's rows to one task; grouping
first lets each map task pre-aggregate.  Identical movie rows form one group
that a join-first plan would pair with every rating once per copy, so the
count is multiplied by the number of copies; the average is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.labels import CATEGORY_HIGH_MIN, CATEGORY_MEDIUM_MIN

SILVER_MOVIE_RATINGS_SQL = """
WITH stats AS (
    SELECT movieId,
           avg(nanvl(rating, CAST(NULL AS DOUBLE)))   AS avg_rating,
           count(nanvl(rating, CAST(NULL AS DOUBLE))) AS n
    FROM {ratings}
    GROUP BY movieId
),
catalog AS (
    SELECT movieId, title, genres, count(*) AS copies
    FROM {movies}
    GROUP BY movieId, title, genres
)
SELECT c.movieId, c.title, c.genres,
       s.avg_rating,
       CAST(coalesce(s.n, 0) * c.copies AS BIGINT) AS rating_count
FROM catalog c LEFT JOIN stats s ON c.movieId = s.movieId
"""

GOLD_GENRES_SQL = f"""
SELECT movieId, title, genres, avg_rating, rating_count,
       CASE WHEN avg_rating >= {CATEGORY_HIGH_MIN} THEN 'High'
            WHEN avg_rating >= {CATEGORY_MEDIUM_MIN} THEN 'Medium'
            ELSE 'Low' END AS rating_category,
       genre
FROM {{silver}}
LATERAL VIEW explode(split(genres, '[|]', -1)) g AS genre
WHERE rating_count >= {{min_ratings}}
"""


def model_silver_ratings(spark: SparkSession, movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``movieId, title, genres, avg_rating, rating_count`` per catalog movie."""
    return spark.sql(SILVER_MOVIE_RATINGS_SQL, movies=movies, ratings=ratings)


def model_gold_genres(spark: SparkSession, silver: DataFrame, min_ratings: int = 100) -> DataFrame:
    """Movies with at least ``min_ratings`` ratings, categorised, one row per genre token."""
    return spark.sql(GOLD_GENRES_SQL, silver=silver, min_ratings=min_ratings)


def build_sql_models(
    spark: SparkSession,
    movies_table: str,
    ratings_table: str,
    database: str,
    location: str,
    min_ratings: int = 100,
) -> DataFrame:
    """Store the silver model as view ``<database>.silver_movie_ratings`` and the
    gold model as table ``<database>.gold_movie_analytics``, replacing both.

    The sources are catalog tables, so the view follows later changes to them;
    the gold table is a stored copy that does not.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {database}")
    silver_sql = SILVER_MOVIE_RATINGS_SQL.replace("{ratings}", ratings_table).replace("{movies}", movies_table)
    spark.sql(f"CREATE OR REPLACE VIEW {database}.silver_movie_ratings AS {silver_sql}")
    gold_sql = GOLD_GENRES_SQL.replace("{silver}", f"{database}.silver_movie_ratings").replace(
        "{min_ratings}", str(int(min_ratings))
    )
    gold = spark.sql(gold_sql)
    gold.write.mode("overwrite").option("path", location).saveAsTable(f"{database}.gold_movie_analytics")
    return spark.table(f"{database}.gold_movie_analytics")
