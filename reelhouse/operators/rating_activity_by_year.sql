-- Ratings, their mean and distinct raters per calendar year of rating (UTC).
WITH dated AS (
    SELECT userId, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
           CAST(year(make_timestamp(timestamp * 1000000)) AS BIGINT) AS year
    FROM ratings
    WHERE timestamp IS NOT NULL
)
SELECT year, CAST(count(*) AS BIGINT) AS rating_rows, CAST(count(rating) AS BIGINT) AS num_ratings,
       avg(rating) AS avg_rating,
       CAST(count(DISTINCT userId) AS BIGINT) AS raters
FROM dated
GROUP BY year
