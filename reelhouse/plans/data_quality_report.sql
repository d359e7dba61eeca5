-- Rows of each raw table that fail a check: missing, repeated, unknown or out of range.
SELECT 'movies' AS table_name, 'movieId' AS column_name, 'missing' AS check_name, count(*) AS row_count, count(*) FILTER (movieId IS NULL) AS failed_rows FROM movies
UNION ALL SELECT 'movies' AS table_name, 'title' AS column_name, 'missing' AS check_name, count(*) AS row_count, count(*) FILTER (title IS NULL) AS failed_rows FROM movies
UNION ALL SELECT 'movies' AS table_name, 'genres' AS column_name, 'missing' AS check_name, count(*) AS row_count, count(*) FILTER (genres IS NULL) AS failed_rows FROM movies
UNION ALL SELECT 'ratings' AS table_name, 'userId' AS column_name, 'missing' AS check_name, count(*) AS row_count, count(*) FILTER (userId IS NULL) AS failed_rows FROM ratings
UNION ALL SELECT 'ratings' AS table_name, 'movieId' AS column_name, 'missing' AS check_name, count(*) AS row_count, count(*) FILTER (movieId IS NULL) AS failed_rows FROM ratings
UNION ALL SELECT 'ratings' AS table_name, 'rating' AS column_name, 'missing' AS check_name, count(*) AS row_count, count(*) FILTER (rating IS NULL OR isnan(rating)) AS failed_rows FROM ratings
UNION ALL SELECT 'ratings' AS table_name, 'timestamp' AS column_name, 'missing' AS check_name, count(*) AS row_count, count(*) FILTER (timestamp IS NULL) AS failed_rows FROM ratings
UNION ALL SELECT 'tags' AS table_name, 'userId' AS column_name, 'missing' AS check_name, count(*) AS row_count, count(*) FILTER (userId IS NULL) AS failed_rows FROM tags
UNION ALL SELECT 'tags' AS table_name, 'movieId' AS column_name, 'missing' AS check_name, count(*) AS row_count, count(*) FILTER (movieId IS NULL) AS failed_rows FROM tags
UNION ALL SELECT 'tags' AS table_name, 'tag' AS column_name, 'missing' AS check_name, count(*) AS row_count, count(*) FILTER (tag IS NULL) AS failed_rows FROM tags
UNION ALL SELECT 'tags' AS table_name, 'timestamp' AS column_name, 'missing' AS check_name, count(*) AS row_count, count(*) FILTER (timestamp IS NULL) AS failed_rows FROM tags
UNION ALL SELECT 'links' AS table_name, 'movieId' AS column_name, 'missing' AS check_name, count(*) AS row_count, count(*) FILTER (movieId IS NULL) AS failed_rows FROM links
UNION ALL SELECT 'links' AS table_name, 'imdbId' AS column_name, 'missing' AS check_name, count(*) AS row_count, count(*) FILTER (imdbId IS NULL) AS failed_rows FROM links
UNION ALL SELECT 'links' AS table_name, 'tmdbId' AS column_name, 'missing' AS check_name, count(*) AS row_count, count(*) FILTER (tmdbId IS NULL) AS failed_rows FROM links
UNION ALL SELECT 'genome_tags' AS table_name, 'tagId' AS column_name, 'missing' AS check_name, count(*) AS row_count, count(*) FILTER (tagId IS NULL) AS failed_rows FROM genome_tags
UNION ALL SELECT 'genome_tags' AS table_name, 'tag' AS column_name, 'missing' AS check_name, count(*) AS row_count, count(*) FILTER (tag IS NULL) AS failed_rows FROM genome_tags
UNION ALL SELECT 'genome_scores' AS table_name, 'movieId' AS column_name, 'missing' AS check_name, count(*) AS row_count, count(*) FILTER (movieId IS NULL) AS failed_rows FROM genome_scores
UNION ALL SELECT 'genome_scores' AS table_name, 'tagId' AS column_name, 'missing' AS check_name, count(*) AS row_count, count(*) FILTER (tagId IS NULL) AS failed_rows FROM genome_scores
UNION ALL SELECT 'genome_scores' AS table_name, 'relevance' AS column_name, 'missing' AS check_name, count(*) AS row_count, count(*) FILTER (relevance IS NULL OR isnan(relevance)) AS failed_rows FROM genome_scores
UNION ALL SELECT 'movies', 'movieId', 'repeated', count(*), count(movieId) - count(DISTINCT movieId) FROM movies
UNION ALL SELECT 'links', 'movieId', 'repeated', count(*), count(movieId) - count(DISTINCT movieId) FROM links
UNION ALL SELECT 'genome_tags', 'tagId', 'repeated', count(*), count(tagId) - count(DISTINCT tagId) FROM genome_tags
UNION ALL SELECT 'ratings', 'movieId', 'unknown', count(*), count(*) FILTER (movieId IS NOT NULL AND movieId NOT IN (SELECT movieId FROM movies WHERE movieId IS NOT NULL)) FROM ratings
UNION ALL SELECT 'tags', 'movieId', 'unknown', count(*), count(*) FILTER (movieId IS NOT NULL AND movieId NOT IN (SELECT movieId FROM movies WHERE movieId IS NOT NULL)) FROM tags
UNION ALL SELECT 'links', 'movieId', 'unknown', count(*), count(*) FILTER (movieId IS NOT NULL AND movieId NOT IN (SELECT movieId FROM movies WHERE movieId IS NOT NULL)) FROM links
UNION ALL SELECT 'genome_scores', 'movieId', 'unknown', count(*), count(*) FILTER (movieId IS NOT NULL AND movieId NOT IN (SELECT movieId FROM movies WHERE movieId IS NOT NULL)) FROM genome_scores
UNION ALL SELECT 'genome_scores', 'tagId', 'unknown', count(*), count(*) FILTER (tagId IS NOT NULL AND tagId NOT IN (SELECT tagId FROM genome_tags WHERE tagId IS NOT NULL)) FROM genome_scores
UNION ALL SELECT 'ratings', 'rating', 'out_of_range', count(*), count(*) FILTER (NOT isnan(rating) AND (rating < 0.5 OR rating > 5)) FROM ratings
UNION ALL SELECT 'genome_scores', 'relevance', 'out_of_range', count(*), count(*) FILTER (NOT isnan(relevance) AND (relevance < 0 OR relevance > 1)) FROM genome_scores
