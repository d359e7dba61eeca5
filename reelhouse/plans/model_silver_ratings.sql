-- Catalog movies left-joined to raw ratings, grouped by movie.
WITH clean_ratings AS (
    SELECT movieId, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating FROM ratings
),
silver AS (
    SELECT m.movieId, m.title, m.genres, avg(r.rating) AS avg_rating, CAST(count(r.rating) AS BIGINT) AS rating_count
    FROM movies m LEFT JOIN clean_ratings r ON m.movieId = r.movieId
    GROUP BY m.movieId, m.title, m.genres
)
SELECT movieId, title, genres, avg_rating, rating_count FROM silver
