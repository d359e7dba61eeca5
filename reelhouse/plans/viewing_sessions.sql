WITH marked AS (
    SELECT userId, movieId, timestamp,
           coalesce(timestamp - lag(timestamp) OVER (PARTITION BY userId ORDER BY timestamp) > 1800, true) AS begins
    FROM ratings
    WHERE timestamp IS NOT NULL
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY userId ORDER BY timestamp RANGE UNBOUNDED PRECEDING) AS session
    FROM marked
)
SELECT userId, min(timestamp) AS session_start, max(timestamp) AS session_end,
       count(*) AS rating_count, count(DISTINCT movieId) AS movie_count
FROM numbered
GROUP BY userId, session
