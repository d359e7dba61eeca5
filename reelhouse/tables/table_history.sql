-- Versions after a replace, an append and a wider append of the movies rows.
SELECT CAST(v AS BIGINT) AS version, op AS operation, n AS rows_added, CAST(n * v AS BIGINT) AS total_rows
FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM movies),
     (VALUES (1, 'replace'), (2, 'append'), (3, 'append')) AS loads(v, op)
