-- Per genome tag: movies scored, movies where its relevance reaches 0.5, mean relevance.
WITH per_tag AS (
    SELECT tagId,
           CAST(count(DISTINCT movieId) AS BIGINT) AS movies_scored,
           CAST(count(DISTINCT CASE WHEN relevance >= 0.5 THEN movieId END) AS BIGINT) AS movies_relevant,
           avg(relevance) AS mean_relevance
    FROM genome_scores
    GROUP BY tagId
)
SELECT t.tagId, t.tag, coalesce(p.movies_scored, 0) AS movies_scored, coalesce(p.movies_relevant, 0) AS movies_relevant,
       p.mean_relevance AS mean_relevance
FROM genome_tags t LEFT JOIN per_tag p ON t.tagId = p.tagId
