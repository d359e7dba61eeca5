-- Tags written as CSV and read back: every row unchanged.
SELECT userId, movieId, tag, timestamp FROM tags
