-- The stored SQL gold model: movies with at least 100 ratings, one row per genre token.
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
)
SELECT movieId, title, genres, avg_rating, rating_count, rating_category, genre FROM model_gold
