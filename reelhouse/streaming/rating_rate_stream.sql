WITH parsed AS (
    SELECT timestamp AS produced, CASE WHEN json_valid(decode(value)) THEN json(decode(value)) END AS j
    FROM topic_messages WHERE topic = 'ratings'
),
fields AS (
    SELECT produced, TRY_CAST(TRY_CAST(j->>'userId' AS DOUBLE) AS BIGINT) AS userId,
           TRY_CAST(TRY_CAST(j->>'movieId' AS DOUBLE) AS BIGINT) AS movieId, TRY_CAST(j->>'rating' AS DOUBLE) AS rating,
           TRY_CAST(TRY_CAST(j->>'timestamp' AS DOUBLE) AS BIGINT) AS timestamp
    FROM parsed
)
SELECT date_trunc('minute', produced)::TIMESTAMP AS window_start, count(*) AS message_count,
       count(*) FILTER (userId IS NULL OR movieId IS NULL OR rating IS NULL OR isnan(rating) OR timestamp IS NULL) AS unusable_count
FROM fields GROUP BY ALL
