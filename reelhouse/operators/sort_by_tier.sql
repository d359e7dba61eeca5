-- The tier extract in the order Low, Medium, High, Top.
WITH clean_ratings AS (
    SELECT movieId, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating
    FROM ratings
),
stats AS (
    SELECT movieId, avg(rating) AS avg_rating, count(rating) AS num_ratings
    FROM clean_ratings
    GROUP BY movieId
),
gold AS (
    SELECT m.movieId, m.title, m.genres,
           nullif(regexp_extract(m.title, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\(([0-9]{4})\)$', 1), '') AS year,
           coalesce(s.avg_rating, 0.0) AS avg_rating,
           s.num_ratings,
           CASE WHEN coalesce(s.avg_rating, 0.0) > 0 AND coalesce(s.avg_rating, 0.0) <= 2.5 THEN 'Low'
                WHEN coalesce(s.avg_rating, 0.0) > 2.5 AND coalesce(s.avg_rating, 0.0) <= 3.5 THEN 'Medium'
                WHEN coalesce(s.avg_rating, 0.0) > 3.5 AND coalesce(s.avg_rating, 0.0) <= 4.2 THEN 'High'
                WHEN coalesce(s.avg_rating, 0.0) > 4.2 AND coalesce(s.avg_rating, 0.0) <= 5 THEN 'Top'
           END AS rating_tier
    FROM movies m LEFT JOIN stats s ON m.movieId = s.movieId
),
tier_names(rating_tier, tier_order) AS (VALUES ('Low', 1), ('Medium', 2), ('High', 3), ('Top', 4)),
tier_counts AS (
    SELECT t.rating_tier, t.tier_order, CAST(count(g.movieId) AS BIGINT) AS count
    FROM tier_names t LEFT JOIN gold g ON g.rating_tier = t.rating_tier
    GROUP BY t.rating_tier, t.tier_order
),
distribution AS (
    SELECT CAST(row_number() OVER (ORDER BY count DESC, tier_order) AS INTEGER) AS position,
           rating_tier, count, tier_order
    FROM tier_counts
)
SELECT CAST(tier_order AS INTEGER) AS position, rating_tier AS tier, count FROM distribution
