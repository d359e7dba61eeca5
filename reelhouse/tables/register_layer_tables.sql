-- Rows of the seven registered layer tables.
SELECT 'bronze_movies' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM movies
UNION ALL SELECT 'bronze_ratings', count(*) FROM ratings
UNION ALL SELECT 'bronze_tags', count(*) FROM tags
UNION ALL SELECT 'silver_movies', count(*) FROM movies
UNION ALL SELECT 'silver_ratings', count(*) FROM ratings
UNION ALL SELECT 'silver_tags', count(*) FROM tags
UNION ALL SELECT 'gold_movie_analytics', count(*) FROM movies
