WITH usable AS (
    SELECT userId, movieId, timestamp AS rating_timestamp, max(rating) AS rating
    FROM ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating) AND timestamp IS NOT NULL
    GROUP BY userId, movieId, timestamp
)
SELECT t.userId, t.movieId, t.tag, t.timestamp, r.rating, r.rating_timestamp
FROM tags t ASOF LEFT JOIN usable r
  ON t.userId = r.userId AND t.movieId = r.movieId AND t.timestamp >= r.rating_timestamp
