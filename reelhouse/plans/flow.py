"""End-to-end flows: the scheduled load into SQL models, and the full refresh of all outputs.

Each step runs only after the previous one succeeded; a failure stops the
flow with the error of the failed step.  No flow starts the stream consumer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelhouse.plans import layers, models, publish, reports
from reelhouse.sources.raw import read_raw
from reelhouse.sources.topics import publish_topic
from reelhouse.tables import catalog


class FlowStepFailed(RuntimeError):
    """A step of the flow failed; later steps did not run."""


def _run(steps: dict[str, Callable[[], object]]) -> None:
    for name, step in steps.items():
        try:
            step()
        except Exception as exc:
            raise FlowStepFailed(f"step {name} failed; later steps were not run") from exc


def scheduled_flow(
    spark: SparkSession,
    source_dir: str,
    dst_root: str,
    topic_log: str,
    namespace: str,
    max_ratings: int | None = None,
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """Run land, publish and model steps in order; return the SQL gold model rows."""

    def land():
        publish.land_raw_files(spark, source_dir, dst_root)

    def send():
        publish_topic(read_raw(spark, source_dir, "movies"), "movies", topic_log, kafka_options)
        publish_topic(read_raw(spark, source_dir, "ratings"), "ratings", topic_log, kafka_options, max_ratings)

    result = {}

    def model():
        catalog.create_namespace(spark, namespace, f"{dst_root}/{namespace}.db")
        raw = f"{dst_root.rstrip('/')}/bronze/raw"
        for t in ("movies", "ratings"):
            catalog.create_table_over(spark, f"{namespace}.{t}", f"{raw}/{t}")
        result["gold"] = models.build_sql_models(
            spark, f"{namespace}.movies", f"{namespace}.ratings", namespace, f"{dst_root}/{namespace}.db/gold"
        )

    _run({"land_raw_files": land, "publish_topics": send, "build_sql_models": model})
    return result["gold"]


def full_refresh(
    spark: SparkSession, source_dir: str, root: str, dst_root: str, as_of_year: int, at: dt.datetime | None = None
) -> DataFrame:
    """Build all layers under ``root``, publish them to ``dst_root``, then write report, extracts and chart series.

    Each step reads what earlier steps stored; a rerun replaces all outputs.
    Returns ``step, output, row_count`` for everything written.
    """
    gold = layers.layer_path(root, "gold", "movie_analytics")
    written: list[tuple[str, str, int]] = []

    def build():
        for r in layers.build_layers(spark, source_dir, root, at=at).collect():
            written.append(("build_all_layers", f"{r['layer']}/{r['table_name']}", r["row_count"]))

    def copy():
        for r in publish.publish_layers(spark, root, dst_root).collect():
            written.append(("publish_layers", f"{r['layer']}/{r['table_name']}", r["row_count"]))

    def report():
        written.append(("gold_analytics_report", "top_movies", reports.gold_analytics_report(spark, gold, f"{root}/report").count()))

    def extracts():
        for r in reports.serving_extracts(spark, gold, f"{root}/serving", as_of_year).collect():
            written.append(("serving_extracts", r["extract_name"], r["row_count"]))

    def charts():
        series = reports.dashboard_data(spark, f"{root}/serving", as_of_year).groupBy("chart").count().collect()
        counts = {r["chart"]: r["count"] for r in series}
        written.extend(("dashboard_data", chart, counts.get(chart, 0)) for chart in reports.CHARTS)

    _run(
        {
            "build_all_layers": build,
            "publish_layers": copy,
            "gold_analytics_report": report,
            "serving_extracts": extracts,
            "dashboard_data": charts,
        }
    )
    return spark.createDataFrame(written, "step string, output string, row_count bigint")
