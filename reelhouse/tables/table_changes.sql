-- How often each row of gold movie analytics occurs with all ratings, less how often without those since 2020.
WITH counted AS (
    SELECT movieId,
           count(*) AS rows_new, count(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS n_new,
           avg(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS mean_new,
           count(*) FILTER (timestamp IS NULL OR timestamp < 1577836800) AS rows_old,
           count(CASE WHEN isnan(rating) THEN NULL ELSE rating END) FILTER (timestamp IS NULL OR timestamp < 1577836800) AS n_old,
           avg(CASE WHEN isnan(rating) THEN NULL ELSE rating END) FILTER (timestamp IS NULL OR timestamp < 1577836800) AS mean_old
    FROM ratings GROUP BY movieId
), versions AS (
    SELECT m.movieId, m.title, 1 AS sign, CASE WHEN rows_new > 0 THEN n_new END AS num_ratings, coalesce(mean_new, 0) AS mean
    FROM movies m LEFT JOIN counted c ON m.movieId = c.movieId
    UNION ALL
    SELECT m.movieId, m.title, -1, CASE WHEN rows_old > 0 THEN n_old END, coalesce(mean_old, 0)
    FROM movies m LEFT JOIN counted c ON m.movieId = c.movieId
), tiers AS (
    SELECT *, CASE WHEN mean > 0 AND mean <= 2.5 THEN 'Low' WHEN mean > 2.5 AND mean <= 3.5 THEN 'Medium'
                   WHEN mean > 3.5 AND mean <= 4.2 THEN 'High' WHEN mean > 4.2 AND mean <= 5 THEN 'Top' END AS rating_tier
    FROM versions
)
SELECT CASE WHEN sum(sign) > 0 THEN 'added' ELSE 'removed' END AS change, movieId, title, num_ratings, rating_tier,
       CAST(abs(sum(sign)) AS BIGINT) AS copies
FROM tiers GROUP BY movieId, title, num_ratings, rating_tier HAVING sum(sign) <> 0
