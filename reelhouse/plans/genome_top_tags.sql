-- The ten most relevant genome tags of each movie with genome scores.
SELECT s.movieId, CAST(s.rank AS INTEGER) AS rank, s.tagId, t.tag, s.relevance
FROM (
    SELECT movieId, tagId, relevance,
           row_number() OVER (PARTITION BY movieId ORDER BY relevance DESC, tagId) AS rank
    FROM genome_scores
    QUALIFY rank <= 10
) s
LEFT JOIN genome_tags t ON s.tagId = t.tagId
