-- Every stored message of topic ratings, value as UTF-8 text.
SELECT topic, CAST("partition" AS INTEGER) AS "partition", "offset", decode(value) AS value
FROM topic_messages
WHERE topic = 'ratings'
