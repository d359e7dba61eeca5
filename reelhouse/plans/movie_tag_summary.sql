-- Per movie, its normalised user tags with their uses, beside its ten most relevant genome tags.
WITH used AS (
    SELECT movieId, regexp_replace(lower(tag), '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS tag, count(*) AS uses FROM tags GROUP BY ALL
),
named AS (
    SELECT tagId, regexp_replace(lower(tag), '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS tag FROM genome_tags
),
ranked AS (
    SELECT s.movieId, n.tag, s.relevance, row_number() OVER (PARTITION BY s.movieId ORDER BY s.relevance DESC, s.tagId) AS rank
    FROM genome_scores s JOIN named n ON s.tagId = n.tagId
    WHERE n.tag <> '' AND NOT isnan(s.relevance)
),
top AS (SELECT movieId, tag, max(relevance) AS relevance FROM ranked WHERE rank <= 10 GROUP BY movieId, tag)
SELECT coalesce(u.movieId, t.movieId) AS movieId, coalesce(u.tag, t.tag) AS tag, coalesce(u.uses, 0) AS uses, t.relevance
FROM (SELECT * FROM used WHERE tag <> '') u FULL JOIN top t ON u.movieId = t.movieId AND u.tag = t.tag
