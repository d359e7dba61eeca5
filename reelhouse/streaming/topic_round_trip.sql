-- Ratings published and streamed back: the input rows, NaN as null, with their UTC date.
SELECT userId, movieId,
       CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
       timestamp,
       CAST(make_timestamp(timestamp * 1000000) AS DATE) AS rating_date
FROM ratings
