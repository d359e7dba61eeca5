"""Run one job from the command line.

    python -m reelhouse top_movies /data/movielens --show 20
    python -m reelhouse build_all_layers /data/movielens
    python -m reelhouse genre_stats /data/movielens --out /data/reports/genre_stats

``--out`` stores the result as Parquet (replacing that folder); otherwise the
first ``--show`` rows are printed.  ``python -m reelhouse --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from reelhouse import jobs
from reelhouse.session import configure_for_scale


def job_names() -> list[str]:
    """Public functions of ``reelhouse.jobs`` that take ``(spark, source_dir)``."""
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m reelhouse", description="Run a movie-ratings analytics job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("source_dir", nargs="?", help="folder holding the raw inputs as Parquet")
    parser.add_argument("--out", help="store the result as Parquet in this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not storing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--shuffle-partitions", type=int, help="shuffle partition count (default: keep the session's)")
    parser.add_argument("--layer", choices=["bronze", "silver", "gold", "all"], help="the layer that build_all_layers builds")
    parser.add_argument("--root", help="the folder that holds the stored layers, for --layer")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        width = max(len(n) for n in job_names())
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:<{width}}  {doc[0] if doc else ''}")
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.source_dir:
        parser.error("give the folder holding the raw inputs")
    options = {k: v for k, v in (("layer", args.layer), ("root", args.root)) if v}
    if options and args.job != "build_all_layers":
        parser.error("--layer and --root go with build_all_layers")
    spark = SparkSession.builder.appName(f"reelhouse {args.job}").getOrCreate()
    configure_for_scale(spark, args.shuffle_partitions)
    result: DataFrame = getattr(jobs, args.job)(spark, args.source_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
