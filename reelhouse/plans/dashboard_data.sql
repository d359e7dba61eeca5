-- Dashboard series: reversed top 20, tier shares in tier order, the last 50 years.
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
year_rows AS (
    SELECT TRY_CAST(year AS BIGINT) AS year_num, movieId, avg_rating, num_ratings FROM gold
),
year_stats AS (
    SELECT year_num AS year,
           CAST(count(movieId) AS BIGINT) AS movie_count,
           avg(avg_rating) AS avg_rating,
           CAST(coalesce(sum(num_ratings), 0) AS BIGINT) AS total_ratings
    FROM year_rows
    WHERE year_num BETWEEN 1900 AND year(current_date)
    GROUP BY year_num
),
year_trend AS (
    SELECT year, movie_count, round_even((avg_rating) * 100, 0) / 100 AS avg_rating, total_ratings FROM year_stats
),
top20 AS (
    SELECT row_number() OVER (ORDER BY avg_rating DESC, movieId) AS rank,
           title, round_even(avg_rating * 100, 0) / 100 AS value
    FROM gold WHERE num_ratings >= 50
    QUALIFY rank <= 20
),
tier_names(rating_tier, tier_order) AS (VALUES ('Low', 1), ('Medium', 2), ('High', 3), ('Top', 4)),
tiers AS (
    SELECT t.rating_tier, t.tier_order, count(g.movieId) AS n
    FROM tier_names t LEFT JOIN gold g ON g.rating_tier = t.rating_tier
    GROUP BY t.rating_tier, t.tier_order
),
total AS (SELECT sum(n) AS s FROM tiers)
SELECT 'top_movies' AS chart, title AS label, value, CAST((SELECT count(*) FROM top20) + 1 - rank AS INTEGER) AS position
FROM top20
UNION ALL
SELECT 'tier_share', rating_tier, CASE WHEN s > 0 THEN CAST(floor((n * 200 + s) / (2 * s)) AS DOUBLE) END, CAST(tier_order AS INTEGER)
FROM tiers, total
UNION ALL
SELECT 'year_trend', CAST(year AS VARCHAR), avg_rating, CAST(row_number() OVER (ORDER BY year) AS INTEGER)
FROM year_trend WHERE year >= year(current_date) - 50
