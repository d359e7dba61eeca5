WITH parsed AS (
    SELECT partition, "offset", CASE WHEN json_valid(decode(value)) THEN json(decode(value)) END AS j
    FROM topic_messages WHERE topic = 'ratings'
),
fields AS (
    SELECT partition, "offset", TRY_CAST(TRY_CAST(j->>'userId' AS DOUBLE) AS BIGINT) AS userId,
           TRY_CAST(TRY_CAST(j->>'movieId' AS DOUBLE) AS BIGINT) AS movieId, TRY_CAST(j->>'rating' AS DOUBLE) AS rating,
           TRY_CAST(TRY_CAST(j->>'timestamp' AS DOUBLE) AS BIGINT) AS timestamp
    FROM parsed
)
SELECT movieId, partition, "offset", userId, rating, timestamp
FROM fields
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movieId ORDER BY partition, "offset") = 1
