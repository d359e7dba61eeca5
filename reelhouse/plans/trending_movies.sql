-- Per UTC month, the ten catalog movies that gained the most distinct raters over the month before.
WITH monthly AS (
    SELECT movieId, CAST(date_trunc('month', make_timestamp(timestamp * 1000000)) AS DATE) AS month,
           count(DISTINCT userId) AS raters
    FROM ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating) AND timestamp BETWEEN -62135596800 AND 253402300799
    GROUP BY ALL
),
gained AS (
    SELECT a.month, a.movieId, t.title, a.raters, coalesce(b.raters, 0) AS previous_raters
    FROM monthly a
    JOIN (SELECT DISTINCT movieId, title FROM movies) t ON a.movieId = t.movieId
    LEFT JOIN monthly b ON a.movieId = b.movieId AND b.month = a.month - INTERVAL 1 MONTH
),
ranked AS (
    SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY raters - previous_raters DESC, movieId) AS INTEGER) AS position,
           movieId, title, raters, previous_raters
    FROM gained WHERE raters > previous_raters
)
SELECT * FROM ranked WHERE position <= 10
