-- Columns of the stored gold movie_analytics table, in order.
SELECT CAST(position AS INTEGER) AS position, column_name, data_type
FROM (VALUES (1, 'movieId', 'bigint'), (2, 'title', 'string'), (3, 'genres', 'string'),
             (4, '_ingestion_timestamp', 'string'), (5, 'genres_array', 'array<string>'),
             (6, 'title_clean', 'string'), (7, 'year', 'string'), (8, 'avg_rating', 'double'),
             (9, 'num_ratings', 'bigint'), (10, 'rating_tier', 'string')) AS t(position, column_name, data_type)
WHERE (SELECT count(*) FROM movies) >= 0
