-- Version 1 of the three-load history: every movies row once.
SELECT movieId, title, genres FROM movies
