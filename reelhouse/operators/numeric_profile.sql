-- Count, mean and sample standard deviation of each numeric raw column; NaN skipped like null.
WITH cells AS (
    SELECT 'movies' AS table_name, 'movieId' AS column_name, CAST(movieId AS DOUBLE) AS v FROM movies
    UNION ALL
    SELECT 'ratings' AS table_name, 'userId' AS column_name, CAST(userId AS DOUBLE) AS v FROM ratings
    UNION ALL
    SELECT 'ratings' AS table_name, 'movieId' AS column_name, CAST(movieId AS DOUBLE) AS v FROM ratings
    UNION ALL
    SELECT 'ratings' AS table_name, 'rating' AS column_name, CAST(rating AS DOUBLE) AS v FROM ratings
    UNION ALL
    SELECT 'ratings' AS table_name, 'timestamp' AS column_name, CAST(timestamp AS DOUBLE) AS v FROM ratings
    UNION ALL
    SELECT 'tags' AS table_name, 'userId' AS column_name, CAST(userId AS DOUBLE) AS v FROM tags
    UNION ALL
    SELECT 'tags' AS table_name, 'movieId' AS column_name, CAST(movieId AS DOUBLE) AS v FROM tags
    UNION ALL
    SELECT 'tags' AS table_name, 'timestamp' AS column_name, CAST(timestamp AS DOUBLE) AS v FROM tags
    UNION ALL
    SELECT 'links' AS table_name, 'movieId' AS column_name, CAST(movieId AS DOUBLE) AS v FROM links
    UNION ALL
    SELECT 'links' AS table_name, 'imdbId' AS column_name, CAST(imdbId AS DOUBLE) AS v FROM links
    UNION ALL
    SELECT 'links' AS table_name, 'tmdbId' AS column_name, CAST(tmdbId AS DOUBLE) AS v FROM links
    UNION ALL
    SELECT 'genome_tags' AS table_name, 'tagId' AS column_name, CAST(tagId AS DOUBLE) AS v FROM genome_tags
    UNION ALL
    SELECT 'genome_scores' AS table_name, 'movieId' AS column_name, CAST(movieId AS DOUBLE) AS v FROM genome_scores
    UNION ALL
    SELECT 'genome_scores' AS table_name, 'tagId' AS column_name, CAST(tagId AS DOUBLE) AS v FROM genome_scores
    UNION ALL
    SELECT 'genome_scores' AS table_name, 'relevance' AS column_name, CAST(relevance AS DOUBLE) AS v FROM genome_scores
),
clean AS (SELECT table_name, column_name, CASE WHEN NOT isnan(v) THEN v END AS v FROM cells)
SELECT table_name, column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS stddev
FROM clean GROUP BY table_name, column_name
