-- The label each analytics variant gives, per distinct catalog movie id.
WITH clean_ratings AS (
    SELECT movieId, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating FROM ratings
),
silver AS (
    SELECT m.movieId, m.title, m.genres, avg(r.rating) AS avg_rating, CAST(count(r.rating) AS BIGINT) AS rating_count
    FROM movies m LEFT JOIN clean_ratings r ON m.movieId = r.movieId
    GROUP BY m.movieId, m.title, m.genres
),
model_gold AS (
    SELECT movieId, title, genres, avg_rating, rating_count,
           CASE WHEN avg_rating >= 4 THEN 'High' WHEN avg_rating >= 3 THEN 'Medium' ELSE 'Low' END AS rating_category,
           genre
    FROM (SELECT *, unnest(string_split(genres, '|')) AS genre FROM silver)
    WHERE rating_count >= 100
),
stats AS (
    SELECT movieId, avg(rating) AS avg_rating, count(rating) AS num_ratings FROM clean_ratings GROUP BY movieId
),
ids AS (SELECT DISTINCT movieId FROM movies),
model AS (SELECT movieId, min(rating_category) AS category_model FROM model_gold GROUP BY movieId)
SELECT i.movieId,
       CAST(coalesce(s.num_ratings, 0) AS BIGINT) AS num_ratings,
       CASE WHEN coalesce(s.avg_rating, 0.0) > 0 AND coalesce(s.avg_rating, 0.0) <= 2.5 THEN 'Low'
            WHEN coalesce(s.avg_rating, 0.0) > 2.5 AND coalesce(s.avg_rating, 0.0) <= 3.5 THEN 'Medium'
            WHEN coalesce(s.avg_rating, 0.0) > 3.5 AND coalesce(s.avg_rating, 0.0) <= 4.2 THEN 'High'
            WHEN coalesce(s.avg_rating, 0.0) > 4.2 AND coalesce(s.avg_rating, 0.0) <= 5 THEN 'Top' END AS tier_layered,
       CASE WHEN s.movieId IS NULL THEN NULL
            WHEN s.avg_rating >= 4 THEN 'High' WHEN s.avg_rating >= 3 THEN 'Medium' ELSE 'Low' END AS category_batch,
       CASE WHEN s.avg_rating IS NULL THEN 'Unknown'
            WHEN s.avg_rating >= 4 THEN 'High' WHEN s.avg_rating >= 3 THEN 'Medium' ELSE 'Low' END AS category_all,
       md.category_model
FROM ids i LEFT JOIN stats s ON i.movieId = s.movieId LEFT JOIN model md ON i.movieId = md.movieId
