-- Row and column counts of every raw input.
SELECT 'movies' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 3 AS column_count FROM movies
UNION ALL SELECT 'ratings', count(*), 4 FROM ratings
UNION ALL SELECT 'tags', count(*), 4 FROM tags
UNION ALL SELECT 'links', count(*), 3 FROM links
UNION ALL SELECT 'genome_tags', count(*), 2 FROM genome_tags
UNION ALL SELECT 'genome_scores', count(*), 3 FROM genome_scores
UNION ALL SELECT 'topic_messages', count(*), 7 FROM topic_messages
