-- The 20 normalised user tags applied to the most distinct movies.
WITH clean AS (
    SELECT userId, movieId, regexp_replace(lower(tag), '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS tag
    FROM tags
),
per_tag AS (
    SELECT tag, CAST(count(DISTINCT movieId) AS BIGINT) AS movies, CAST(count(DISTINCT userId) AS BIGINT) AS users,
           CAST(count(*) AS BIGINT) AS uses
    FROM clean
    WHERE tag IS NOT NULL AND tag <> ''
    GROUP BY tag
)
SELECT CAST(row_number() OVER (ORDER BY movies DESC, uses DESC, tag) AS INTEGER) AS position, tag, movies, users, uses
FROM per_tag
QUALIFY position <= 20
