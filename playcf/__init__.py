"""Item-based collaborative filtering for game usage logs, built on Spark DataFrames.

The library turns daily play statistics into implicit preferences, learns
item-to-item similarity (co-occurrence, cosine, Euclidean, log-likelihood),
ranks recommendations per device, evaluates them, and maintains a keyed
recommendation store.  Every transform takes and returns DataFrames, so the
steps chain with ``DataFrame.transform`` and Catalyst plans each job as a
whole.

Layout:

* ``sources``   -- declared schemas and readers for the usage log and feeds
* ``functions`` -- Column-expression helpers (dates, rounding, G-squared)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``sinks``     -- table writers: snapshots, text tables, keyed stores
* ``plans``     -- end-to-end jobs taking ``(spark, source_dir)``
* ``streaming`` -- Structured Streaming ingestion and store merging
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
