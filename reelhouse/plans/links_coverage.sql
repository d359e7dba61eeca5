-- External-id coverage of the catalog and tmdb ids shared by several linked catalog movies.
WITH ids AS (SELECT DISTINCT movieId FROM movies),
holders AS (
    SELECT tmdbId, count(DISTINCT movieId) AS n FROM links JOIN ids USING (movieId) WHERE tmdbId IS NOT NULL GROUP BY tmdbId
),
rows AS (
    SELECT i.movieId, l.movieId AS linked, l.imdbId, l.tmdbId, h.n
    FROM ids i
    LEFT JOIN links l ON i.movieId = l.movieId
    LEFT JOIN holders h ON l.tmdbId = h.tmdbId
)
SELECT CAST(count(*) AS BIGINT) AS catalog_movies,
       CAST(count(linked) AS BIGINT) AS with_links,
       CAST(count(imdbId) AS BIGINT) AS with_imdb,
       CAST(count(tmdbId) AS BIGINT) AS with_tmdb,
       CAST(count(DISTINCT CASE WHEN n > 1 THEN tmdbId END) AS BIGINT) AS shared_tmdb_ids,
       CAST(count(CASE WHEN n > 1 THEN 1 END) AS BIGINT) AS movies_sharing_tmdb
FROM rows
