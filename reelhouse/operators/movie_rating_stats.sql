-- Mean and count of non-missing ratings per movie id found in ratings.
WITH clean_ratings AS (
    SELECT movieId, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating
    FROM ratings
),
stats AS (
    SELECT movieId, avg(rating) AS avg_rating, count(rating) AS num_ratings
    FROM clean_ratings
    GROUP BY movieId
)
SELECT movieId, avg_rating, CAST(num_ratings AS BIGINT) AS num_ratings FROM stats
