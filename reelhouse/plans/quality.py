"""Data quality: checks of the raw tables, and how well the catalog is linked to external ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

#: Columns that name each row of their table once.
KEYS = {"movies": "movieId", "links": "movieId", "genome_tags": "tagId"}
#: Columns whose values must occur in another table.
REFERENCES = {
    "ratings": {"movieId": "movies"},
    "tags": {"movieId": "movies"},
    "links": {"movieId": "movies"},
    "genome_scores": {"movieId": "movies", "tagId": "genome_tags"},
}
#: Smallest and largest value of measured columns.
RANGES = {"ratings": {"rating": (0.5, 5.0)}, "genome_scores": {"relevance": (0.0, 1.0)}}


def links_coverage(movies: DataFrame, links: DataFrame) -> DataFrame:
    """One row: catalog movies, how many have a links row, an imdb id and a
    tmdb id, how many tmdb ids are shared by several linked catalog movies, and
    how many linked catalog movies share one.

    Only links of catalog movies count: an id that a catalog movie shares with an
    unknown movie is not shared in the catalog.
    """
    rows = movies.select("movieId").distinct().join(links.withColumn("_linked", F.lit(True)), "movieId", "left")
    per_tmdb = rows.where(F.col("tmdbId").isNotNull()).groupBy("tmdbId").agg(F.count_distinct("movieId").alias("_holders"))
    rows = rows.join(per_tmdb, "tmdbId", "left")
    shared = F.col("_holders") > F.lit(1)
    return rows.agg(
        F.count(F.lit(1)).alias("catalog_movies"),
        F.count("_linked").alias("with_links"),
        F.count("imdbId").alias("with_imdb"),
        F.count("tmdbId").alias("with_tmdb"),
        F.countDistinct(F.when(shared, F.col("tmdbId"))).alias("shared_tmdb_ids"),
        F.count(F.when(shared, F.lit(1))).alias("movies_sharing_tmdb"),
    )


def _unknown(df: DataFrame, column: str, target: DataFrame) -> DataFrame:
    """Rows of ``df`` whose value is not in ``target``; each value is looked up once, with the number of its rows."""
    values = df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    known = target.select(column).distinct().withColumn("known", F.lit(True))
    failed = F.when(F.col(column).isNotNull() & F.col("known").isNull(), F.col("rows"))
    return values.join(known, column, "left").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(failed), F.lit(0)).alias("failed_rows"),
    ).withColumns({"column_name": F.lit(column), "check_name": F.lit("unknown")})


def data_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per check of each table: how many rows it has and how many fail.

    Checks missing values (null or NaN) in every column, repeated keys,
    references to rows that do not exist, and values out of range.  Missing
    values fail only the first of these.  ``tables`` maps the name of each table
    in :data:`KEYS` and :data:`REFERENCES` to its rows.
    """
    reports = []
    for name, df in tables.items():
        checks = {}
        for field in df.schema.fields:
            missing = F.col(field.name).isNull()
            if isinstance(field.dataType, (DoubleType, FloatType)):
                missing |= F.isnan(field.name)
            checks[field.name, "missing"] = F.count_if(missing)
        if name in KEYS:
            checks[KEYS[name], "repeated"] = F.count(KEYS[name]) - F.count_distinct(KEYS[name])
        for column, (low, high) in RANGES.get(name, {}).items():
            value = F.col(column)
            checks[column, "out_of_range"] = F.count_if(~F.isnan(value) & ~value.between(low, high))
        counts = df.agg(F.count(F.lit(1)).alias("row_count"), *[c.alias(f"n{i}") for i, c in enumerate(checks.values())])
        rows = ", ".join(f"'{column}', '{check}', n{i}" for i, (column, check) in enumerate(checks))
        found = [counts.select("row_count", F.expr(f"stack({len(checks)}, {rows}) as (column_name, check_name, failed_rows)"))]
        for column, target in REFERENCES.get(name, {}).items():
            found.append(_unknown(df, column, tables[target]))
        columns = [F.lit(name).alias("table_name"), "column_name", "check_name", "row_count", "failed_rows"]
        reports += [report.select(*columns) for report in found]
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out
