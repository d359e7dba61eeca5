"""Movie-ratings analytics on Spark.

Raw catalog, rating and tag records are refined through bronze, silver and
gold tables and turned into rankings, rating-tier distributions, genre and
release-year statistics, serving extracts, data profiles, streamed ingests and
versioned tables.  Every job is written with the DataFrame, SQL and Structured
Streaming APIs so that Catalyst plans it and the cluster runs it.

Subpackages:

* ``functions`` -- column expressions (genre split, title year, tiers, ...)
* ``operators`` -- DataFrame transforms (filters, joins, aggregates, rankings)
* ``sources``   -- reading and writing files, extracts and topic logs
* ``plans``     -- the layered pipeline, analytics variants, SQL models, reports
* ``streaming`` -- topic ingest with Structured Streaming
* ``tables``    -- catalog tables and versioned tables
"""

__version__ = "0.1.0"

__all__ = ["functions", "operators", "sources", "plans", "streaming", "tables"]
