"""What users do over time: sittings, their rating before a tag, and who comes back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.numbers import nan_to_null
from reelhouse.operators.graph import stored

#: Seconds of one span of a user's time that is ordered by one task.
SPAN_SECONDS = 7 * 86400
#: First second of year 1 and the second after year 9999, in UTC.
FIRST_SECOND, END_SECOND = -62135596800, 253402300800


def viewing_sessions(ratings: DataFrame, gap: int = 1800) -> DataFrame:
    """Each user's ratings grouped into sittings; a pause of more than ``gap`` seconds ends one.

    Returns ``userId, session_start, session_end, rating_count, movie_count``.
    Rows without a timestamp are left out.

    Ratings are ordered within weeks of a user, so that one with very many
    ratings is no bottleneck.  Only sittings within ``gap`` of the border of a week
    can go on in another one; these few are compared with each other and joined.
    """
    rows = ratings.where("timestamp is not null").select("userId", "movieId", "timestamp")
    rows = rows.withColumn("week", F.floor(F.col("timestamp") / SPAN_SECONDS))
    within = Window.partitionBy("userId", "week").orderBy("timestamp")
    pause = F.col("timestamp") - F.lag("timestamp").over(within)
    begins = F.when(pause.isNull() | (pause > gap), F.col("timestamp"))
    rows = rows.withColumn("begins", begins).withColumn("session_start", F.max("begins").over(within))
    sittings = rows.groupBy("userId", "week", "session_start").agg(
        F.max("timestamp").alias("session_end"), F.count(F.lit(1)).alias("rating_count"), F.collect_set("movieId").alias("movies")
    )
    sittings = stored(sittings, "sittings")

    week_start = F.col("week") * SPAN_SECONDS
    at_border = (F.col("session_start") - week_start <= gap) | (week_start + SPAN_SECONDS - F.col("session_end") <= gap)
    whole = sittings.where(~at_border).withColumn("movie_count", F.size("movies").cast("long"))
    in_order = Window.partitionBy("userId").orderBy("session_start")
    pause = F.col("session_start") - F.lag("session_end").over(in_order)
    parts = sittings.where(at_border).withColumn("begins", F.when(pause.isNull() | (pause > gap), F.col("session_start")))
    parts = parts.withColumn("session_start", F.max("begins").over(in_order))
    # A part's movies are rows of their own here; its first one carries the number of ratings.
    parts = parts.select("userId", "session_start", "session_end", "rating_count", F.posexplode_outer("movies").alias("place", "movieId"))
    joined = parts.groupBy("userId", "session_start").agg(
        F.max("session_end").alias("session_end"),
        F.sum(F.when(F.coalesce("place", F.lit(0)) == 0, F.col("rating_count"))).alias("rating_count"),
        F.count_distinct("movieId").alias("movie_count"),
    )
    return whole.select(joined.columns).union(joined)


def rating_before_tag(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every tag with the last rating that its user had given the movie when they applied it.

    Returns the tags' ``userId, movieId, tag, timestamp`` with ``rating`` and
    ``rating_timestamp``, both null if there is none.  A rating in the same second
    counts; of several in one second, the highest does.  Missing ratings and those
    without a time are passed over.

    Ratings and tags of a user and movie are laid out in time together, each
    moment once, so no tag meets all ratings and repeated rows cost nothing.
    """
    keys = ["userId", "movieId"]
    tagged = tags.select(*keys, "timestamp").distinct()
    usable = ratings.withColumn("rating", nan_to_null("rating")).where("rating is not null and timestamp is not null")
    rated = (
        usable.join(tagged.select(keys).distinct(), keys, "left_semi")
        .groupBy(*keys, "timestamp")
        .agg(F.max("rating").alias("rating"))
        .select(*keys, "timestamp", F.struct("rating", F.col("timestamp").alias("rating_timestamp")).alias("found"))
    )
    moments = rated.withColumn("is_tag", F.lit(False)).unionByName(tagged.withColumn("is_tag", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy(*keys).orderBy("timestamp", "is_tag").rowsBetween(Window.unboundedPreceding, 0)
    latest = moments.withColumn("found", F.last("found", ignorenulls=True).over(so_far)).where("is_tag and found is not null")
    return tags.join(latest.select(*keys, "timestamp", "found"), [*keys, "timestamp"], "left").select(
        *keys, "tag", "timestamp", "found.rating", "found.rating_timestamp"
    )


def month_of(seconds: Column | str) -> Column:
    """First day of the UTC month of an epoch time."""
    days = F.floor(F.col(seconds) / 86400).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "month")


def rating_months(ratings: DataFrame) -> DataFrame:
    """``userId`` and ``month`` of every rating with a time in the years 1 to 9999."""
    dated = ratings.where(F.col("timestamp").between(FIRST_SECOND, END_SECOND - 1))
    return dated.select("userId", month_of("timestamp").alias("month"))


def monthly_summaries(ratings: DataFrame) -> DataFrame:
    """One row for each month with ratings: ``month`` and a small sketch of the ``users`` who rated."""
    return rating_months(ratings).groupBy("month").agg(F.hll_sketch_agg("userId", F.lit(14)).alias("users"))


def reach(summaries: DataFrame, spans: tuple[int, ...] = (1, 3, 12)) -> DataFrame:
    """How many different users rated in each month or the months before it.

    ``summaries`` holds the rows of :func:`monthly_summaries`.  Returns ``month``,
    ``span`` (in months) and ``raters``, estimated with a standard error of 1%.
    """
    wanted = summaries.select("month", F.explode(F.array(*map(F.lit, spans))).alias("span"))
    parts = wanted.select("month", "span", F.explode(F.sequence(F.lit(0), F.col("span") - 1)).alias("back"))
    parts = parts.withColumn("part", F.add_months("month", -F.col("back")))
    joined = parts.join(summaries.select(F.col("month").alias("part"), "users"), "part")
    return joined.groupBy("month", "span").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("raters"))


def viewer_retention(ratings: DataFrame) -> DataFrame:
    """Of the users who began rating in a month, how many rate in each later month.

    Returns ``cohort, months_later, cohort_users, active_users, share``; months in
    which nobody of a cohort rated have no row.
    """
    # At most one row for each user and month, whatever they rated.
    active = rating_months(ratings).distinct()
    active = active.withColumn("cohort", F.min("month").over(Window.partitionBy("userId")))
    later = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = active.groupBy("cohort", later.alias("months_later")).agg(F.count(F.lit(1)).alias("active_users"))
    sizes = counts.where("months_later = 0").select("cohort", F.col("active_users").alias("cohort_users"))
    return counts.join(sizes, "cohort").select(
        "cohort", "months_later", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("share")
    )
