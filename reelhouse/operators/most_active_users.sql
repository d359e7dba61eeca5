-- The 100 users with the most rating rows, with their rating profile.
WITH profile AS (
    SELECT userId, CAST(count(*) AS BIGINT) AS rating_rows,
           CAST(count(CASE WHEN NOT isnan(rating) THEN rating END) AS BIGINT) AS num_ratings,
           avg(CASE WHEN NOT isnan(rating) THEN rating END) AS avg_rating,
           CAST(count(DISTINCT movieId) AS BIGINT) AS movies
    FROM ratings
    GROUP BY userId
)
SELECT CAST(row_number() OVER (ORDER BY rating_rows DESC, userId) AS INTEGER) AS position,
       userId, rating_rows, num_ratings, avg_rating AS avg_rating, movies
FROM profile
QUALIFY position <= 100
