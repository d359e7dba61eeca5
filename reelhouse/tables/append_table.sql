-- A self-append doubles every row.
SELECT movieId, title, genres FROM movies
UNION ALL
SELECT movieId, title, genres FROM movies
