-- Per user and genre: ratings and their mean, beside all that the user rated.
WITH used AS (
    SELECT userId, movieId, rating
    FROM ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating) AND movieId IN (SELECT movieId FROM movies)
),
genres AS (
    SELECT DISTINCT movieId, genre
    FROM (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> '' AND genre <> '(no genres listed)'
),
users AS (SELECT userId, count(*) AS n, avg(rating) AS mean FROM used GROUP BY userId)
SELECT u.userId, g.genre, count(*) AS rating_count, avg(u.rating) AS avg_rating,
       count(*) / any_value(t.n) AS share, any_value(t.mean) AS user_avg_rating
FROM used u JOIN genres g ON u.movieId = g.movieId JOIN users t ON u.userId = t.userId
GROUP BY u.userId, g.genre
