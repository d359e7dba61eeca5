-- After create-or-replace the table holds exactly the movies rows.
SELECT movieId, title, genres FROM movies
