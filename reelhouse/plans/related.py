"""Movies that belong together: the same film twice, films alike, films liked by the same users.

Two of these compare movies with each other.  They deal movies into blocks and
handle two blocks in one task, so pairs are counted or scored without ever being
rows of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.numbers import nan_to_null
from reelhouse.functions.text import clean_title, extract_year, normalize_tag
from reelhouse.operators.graph import connected_components, stored

#: Movies of one block; a task holds two blocks.
BLOCK_MOVIES = 1000
#: Likes are dealt into at most this many blocks, or into more once a block would hold more likes than this.
LIKE_BLOCKS, BLOCK_LIKES = 16, 8_000_000
#: Users whose likes travel together, and those whose pairs with a block of movies are counted at once.
PART_USERS, MATRIX_USERS = 8192, 2048


def merge_duplicate_movies(movies: DataFrame, links: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalog movies that are the same film, with the ratings of all their ids combined.

    Two movies are the same film if they share an ``imdbId``, a ``tmdbId``, or
    both year and title (without case and outer white space); so are movies that
    a chain of such matches connects.  Returns a row for each movie id:
    ``movieId``, ``film_id`` (the film's smallest id), ``avg_rating`` and
    ``num_ratings`` of all the film's ratings that hold a number (null and 0
    without any).
    """
    catalog = movies.select("movieId").where("movieId is not null").distinct()
    title, year = normalize_tag(clean_title("title")), extract_year("title")
    named = movies.where((title != "") & year.isNotNull()).select("movieId", F.struct(year.alias("a"), title.alias("b")).alias("key"))
    keys = named.select("movieId", F.lit("title").alias("kind"), F.to_json("key").alias("key"))
    for kind in ("imdbId", "tmdbId"):
        known = links.where(F.col(kind).isNotNull()).join(catalog, "movieId", "left_semi")
        keys = keys.union(known.select("movieId", F.lit(kind), F.col(kind).cast("string")))
    keys = stored(keys.where("movieId is not null").distinct(), "film-keys")
    shared = keys.groupBy("kind", "key").agg(F.min("movieId").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    films = connected_components(keys.join(shared, ["kind", "key"]).select(F.col("movieId").alias("a"), "b"))
    films = catalog.join(films.withColumnRenamed("node", "movieId"), "movieId", "left").select(
        "movieId", F.coalesce("component", "movieId").alias("film_id")
    )
    rating = nan_to_null("rating")
    sums = ratings.groupBy("movieId").agg(F.sum(rating).alias("total"), F.count(rating).alias("n"))
    known = films.join(sums, "movieId").groupBy("film_id").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    return films.join(known, "film_id", "left").select(
        "movieId",
        "film_id",
        F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("avg_rating"),
        F.coalesce("n", F.lit(0)).cast("long").alias("num_ratings"),
    )


def _block_pairs(rows: DataFrame, blocks: int) -> DataFrame:
    """Each row once for every pair of blocks that its movie's ``block`` is part of: ``low`` and ``high``."""
    rows = rows.withColumn("block", _dealt("movieId", blocks))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return rows.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")


def _dealt(column: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")


def _likes_by_blocks(blocks: int, at_once: int):
    """The likes of many users in one row for each pair of blocks, without users who like nothing in one of them."""

    def pack(lists: pa.ListArray) -> pa.RecordBatch:
        movie = lists.flatten().to_numpy()
        user = np.repeat(np.arange(len(lists), dtype=np.int32), np.diff(lists.offsets.to_numpy()))
        block = (movie.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % blocks
        order = np.lexsort((movie, user, block))
        movie, user, block = movie[order], user[order], block[order]
        edges = np.searchsorted(block, np.arange(blocks + 1))
        present = np.zeros((blocks, len(lists)), dtype=bool)
        present[block, user] = True
        rows = []
        for low in range(blocks):
            for high in range(low, blocks):
                row = [low, high]
                for own, other in ((low, high), (high, low)):
                    users, movies = (x[edges[own] : edges[own + 1]] for x in (user, movie))
                    shared = present[other][users]
                    row += [users[shared], movies[shared]]
                if len(row[2]):
                    # Within one block, both sides are the same.
                    rows.append(row if low < high else row[:4] + [row[2][:0], row[3][:0]])
        kinds = [pa.int32(), pa.int32(), *[pa.list_(pa.int32()), pa.list_(pa.int64())] * 2]
        columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
        return pa.RecordBatch.from_arrays(columns, ["low", "high", "users", "movies", "other_users", "other_movies"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                yield pack(batch.column("movies").slice(start, at_once))

    return run


def _both_liked(min_users: int, at_once: int):
    """The pairs of movies, one from each of two blocks, that at least ``min_users`` users like.

    A movie's pairs are counted together, about ``at_once`` likes at a time, so
    memory does not grow with the number of pairs.
    """

    def side(table: pa.Table, users: str, movies: str) -> tuple[np.ndarray, np.ndarray]:
        user, movie = (table.column(c).combine_chunks() for c in (users, movies))
        part = np.repeat(np.arange(len(user), dtype=np.int64) << 32, np.diff(user.offsets.to_numpy()))
        return part + user.flatten().to_numpy(), movie.flatten().to_numpy()

    def run(table: pa.Table) -> pa.Table:
        user, movie = side(table, "users", "movies")
        if table.column("low")[0] == table.column("high")[0]:
            # Sorted by movie within each user: every like meets those after it.
            others, begin = (user, movie), np.arange(1, len(user) + 1)
        else:
            others = side(table, "other_users", "other_movies")
            begin = np.searchsorted(others[0], user)
        size = np.searchsorted(others[0], user, side="right") - begin
        names, other = np.unique(others[1], return_inverse=True)
        order = np.argsort(movie, kind="stable")
        movie, begin, size = movie[order], begin[order], size[order]
        done = np.concatenate([[0], np.cumsum(size)])
        new = np.concatenate([[True], movie[1:] != movie[:-1]])
        number, edges = np.cumsum(new) - 1, np.append(np.flatnonzero(new), len(movie))
        found, at = [], 0
        while at < len(edges) - 1:
            upto = max(at + 1, int(np.searchsorted(done[edges], done[edges[at]] + at_once, side="right")) - 1)
            part = slice(edges[at], edges[upto])
            met = np.arange(size[part].sum()) + np.repeat(begin[part] - done[part] + done[edges[at]], size[part])
            pairs, n = np.unique(np.repeat(number[part], size[part]) * len(names) + other[met], return_counts=True)
            pairs, n = pairs[n >= min_users], n[n >= min_users]
            found.append((movie[edges[pairs // len(names)]], names[pairs % len(names)], n))
            at = upto
        a, b, n = (np.concatenate(x) for x in zip(*found))
        return pa.table({"movieId": np.minimum(a, b), "other_movieId": np.maximum(a, b), "users_both": n})

    return run


def movies_liked_together(ratings: DataFrame, min_rating: float = 4.0, min_users: int = 50) -> DataFrame:
    """Pairs of movies that at least ``min_users`` users both like, and how much more often than chance.

    A user likes a movie that they gave ``min_rating`` or more at least once.
    Returns ``movieId, other_movieId, users_both, movie_users,
    other_movie_users, lift``; a lift above 1 means more often than chance.

    Movies with fewer users can be in no such pair and are left out first.  The
    likes of many users are packed together for each pair of blocks, and one task
    counts all users of two blocks, so only pairs of the result leave it.
    """
    likes = ratings.where((nan_to_null("rating") >= min_rating) & F.col("userId").isNotNull() & F.col("movieId").isNotNull())
    likes = stored(likes.select("userId", "movieId").distinct(), "likes")
    users = likes.select("userId").distinct().count()
    popular = likes.groupBy("movieId").agg(F.count(F.lit(1)).alias("movie_users")).where(F.col("movie_users") >= min_users)
    popular = stored(popular, "popular-movies")
    movies, total = popular.agg(F.count(F.lit(1)), F.coalesce(F.sum("movie_users"), F.lit(0))).first()
    blocks = min(movies // BLOCK_MOVIES + 1, max(LIKE_BLOCKS, total // BLOCK_LIKES + 1))
    lists = likes.join(popular.select("movieId"), "movieId").groupBy("userId").agg(F.collect_list("movieId").alias("movies"))
    sides = "users array<int>, movies array<long>, other_users array<int>, other_movies array<long>"
    pairs = (
        lists.select("movies")
        .mapInArrow(_likes_by_blocks(blocks, PART_USERS), f"low int, high int, {sides}")
        .groupBy("low", "high")
        .applyInArrow(_both_liked(min_users, MATRIX_USERS * BLOCK_MOVIES), "movieId long, other_movieId long, users_both long")
    )
    other = popular.select(F.col("movieId").alias("other_movieId"), F.col("movie_users").alias("other_movie_users"))
    lift = F.col("users_both") * F.lit(float(users)) / (F.col("movie_users").cast("double") * F.col("other_movie_users"))
    return pairs.join(popular, "movieId").join(other, "other_movieId").select(
        "movieId", "other_movieId", "users_both", "movie_users", "other_movie_users", lift.alias("lift")
    )


def _most_similar(k: int):
    """For each movie of two blocks, the ``k`` most similar ones of the other block."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("movieId")
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        movie, block = table.column("movieId").to_numpy(), table.column("block").to_numpy()
        tags, values = (table.column(c).combine_chunks() for c in ("tags", "scores"))
        column = np.unique(tags.flatten().to_numpy(), return_inverse=True)[1]
        profiles = np.zeros((len(movie), column.max() + 1))
        profiles[np.repeat(np.arange(len(movie)), np.diff(tags.offsets.to_numpy())), column] = values.flatten().to_numpy()
        profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)
        found = []
        for own, others in {(low, high), (high, low)}:
            a, b = np.flatnonzero(block == own), np.flatnonzero(block == others)
            if not len(a) or not len(b):
                continue
            # Rounding makes equal profiles tie, whatever the order of summation.
            scores = np.round(np.clip(profiles[a] @ profiles[b].T, -1, 1), 12)
            scores[a[:, None] == b[None, :]] = -np.inf
            limit = np.partition(scores, -k, axis=1)[:, -k] if len(b) > k else np.full(len(a), -np.inf)
            i, j = np.nonzero((scores >= limit[:, None]) & (scores > -np.inf))
            order = np.lexsort((j, -scores[i, j], i))
            i, j = i[order], j[order]
            top = np.arange(len(i)) - np.searchsorted(i, i) < k
            found.append((movie[a[i[top]]], movie[b[j[top]]], scores[i[top], j[top]]))
        columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, t) for t in ("i8", "i8", "f8")]
        return pa.table(dict(zip(("movieId", "similar_movieId", "similarity"), columns)))

    return run


def similar_movies(scores: DataFrame, k: int = 10) -> DataFrame:
    """For every movie with genome scores, the ``k`` movies with the most similar ones.

    Similarity is the cosine of the angle between two movies' relevances; a
    missing relevance counts as 0, and movies without any other are left out.
    Returns ``movieId, position, similar_movieId, similarity``, exact to 12
    digits; ties rank by the smaller id.
    """
    relevance = F.max(F.coalesce(nan_to_null("relevance"), F.lit(0.0))).alias("score")
    known = scores.where("movieId is not null and tagId is not null").groupBy("movieId", "tagId").agg(relevance)
    profiles = known.where("score <> 0").groupBy("movieId").agg(F.collect_list(F.struct("tagId", "score")).alias("profile"))
    profiles = profiles.select("movieId", F.col("profile.tagId").alias("tags"), F.col("profile.score").alias("scores"))
    profiles = stored(profiles, "genome-profiles")
    best = (
        _block_pairs(profiles, profiles.count() // BLOCK_MOVIES + 1)
        .groupBy("low", "high")
        .applyInArrow(_most_similar(k), "movieId long, similar_movieId long, similarity double")
    )
    order = Window.partitionBy("movieId").orderBy(F.col("similarity").desc(), "similar_movieId")
    ranked = best.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return ranked.select("movieId", "position", "similar_movieId", "similarity")
