-- Ratings of each star value per genre and UTC year of rating, with their share of that genre and year.
WITH genres AS (
    SELECT DISTINCT movieId, genre
    FROM (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> '' AND genre <> '(no genres listed)'
),
counted AS (
    SELECT g.genre, CAST(year(make_timestamp(r.timestamp * 1000000)) AS INTEGER) AS rating_year, r.rating, count(*) AS rating_count
    FROM ratings r JOIN genres g ON r.movieId = g.movieId
    WHERE r.rating IS NOT NULL AND NOT isnan(r.rating) AND r.timestamp BETWEEN -62135596800 AND 253402300799
    GROUP BY ALL
)
SELECT genre, rating_year, rating, rating_count,
       rating_count / sum(rating_count) OVER (PARTITION BY genre, rating_year) AS share
FROM counted
