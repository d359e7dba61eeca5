-- Per genre: mean of movie averages, distinct movies, total ratings.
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
bridge AS (
    SELECT movieId, genre, title, year, avg_rating, CAST(coalesce(num_ratings, 0) AS BIGINT) AS num_ratings
    FROM (SELECT *, unnest(string_split(genres, '|')) AS genre FROM gold)
    WHERE genre <> '' AND genre <> '(no genres listed)'
)
SELECT genre, avg(avg_rating) AS avg_genre_rating, CAST(count(DISTINCT movieId) AS BIGINT) AS total_movies,
       CAST(sum(num_ratings) AS BIGINT) AS total_ratings
FROM bridge GROUP BY genre
