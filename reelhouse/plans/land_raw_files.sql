-- Rows of each landed raw input.
SELECT 'movies' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM movies
UNION ALL SELECT 'ratings', count(*) FROM ratings
UNION ALL SELECT 'tags', count(*) FROM tags
UNION ALL SELECT 'links', count(*) FROM links
UNION ALL SELECT 'genome_tags', count(*) FROM genome_tags
UNION ALL SELECT 'genome_scores', count(*) FROM genome_scores
