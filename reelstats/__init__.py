"""Ratings analytics on Spark.

Cleans a movie catalogue, a user table, a ratings log and a ZIP reference file,
and computes catalogue summaries, per-segment leaderboards, audience-by-genre
distributions, data-quality reports, sketches, rating models and streaming
views from them. Every operator is a function from DataFrames to DataFrames
built from Spark's own expressions, so the same code runs on a laptop or a
cluster.

Layout:

* ``functions``  column expressions: title parsing, genre lists, age bands,
  code dictionaries, feed-line validation.
* ``sources``    declared schemas, table readers and the table store.
* ``operators``  DataFrame operators: preparation, catalogue, statistics,
  leaderboards, distributions, lookups, quality checks, sketches, feeds, models.
* ``plans``      jobs that read a data folder and run an operator chain,
  including the batch refresh and the feed ingest.
* ``streaming``  Structured Streaming versions of the live reports.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

# Layout version of stored tables and stream checkpoints; part of every store
# path, so that a new layout never reads state written by an older one.
STORE_LAYOUT = "3"
