-- Silver tables keep every bronze row and name the columns they add.
SELECT 'movies' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 'genres_array,title_clean,year' AS added_columns FROM movies
UNION ALL SELECT 'ratings', count(*), 'rating_date' FROM ratings
UNION ALL SELECT 'tags', count(*), 'tag_clean,tag_date' FROM tags
