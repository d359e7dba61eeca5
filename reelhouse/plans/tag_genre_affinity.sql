-- For each valid genre token, the five normalised user tags applied most often to its movies.
WITH clean AS (
    SELECT movieId, regexp_replace(lower(tag), '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS tag
    FROM tags
),
per_movie AS (
    SELECT movieId, tag, count(*) AS uses FROM clean WHERE tag IS NOT NULL AND tag <> '' GROUP BY movieId, tag
),
genres AS (
    SELECT DISTINCT movieId, genre
    FROM (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> '' AND genre <> '(no genres listed)'
),
per_genre AS (
    SELECT g.genre, p.tag, CAST(sum(p.uses) AS BIGINT) AS uses, CAST(count(DISTINCT p.movieId) AS BIGINT) AS movies
    FROM per_movie p JOIN genres g ON p.movieId = g.movieId
    GROUP BY g.genre, p.tag
)
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY uses DESC, tag) AS INTEGER) AS rank, tag, uses, movies
FROM per_genre
QUALIFY rank <= 5
