"""End-to-end jobs.  Each takes ``(spark, source_dir)`` plus keyword parameters.

* ``daily``     -- the daily recommendation run, its variants and tuning sweeps
* ``usage``     -- projection, windows, totals, shares and quality of the usage log
* ``feeds``     -- similarity and recommendation over the preference feed and stored links
* ``store``     -- merging, expiry, migration and views of the recommendation store
* ``backfill``  -- resumable multi-day runs: backfill and incremental pair counts
"""
