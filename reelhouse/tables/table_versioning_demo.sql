-- Gold movie analytics (one row per movies row) registered, self-appended, then appended wider.
SELECT CAST(v AS BIGINT) AS version, op AS operation, CAST(n * a AS BIGINT) AS rows_added, CAST(n * t AS BIGINT) AS total_rows
FROM (SELECT count(*) AS n FROM movies),
     (VALUES (1, 'replace', 1, 1), (2, 'append', 1, 2), (3, 'append', 2, 4)) AS loads(v, op, a, t)
