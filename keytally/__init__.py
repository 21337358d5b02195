"""keytally: keyed running totals over purchase events, built on Spark.

Clients post JSON batches of purchases; the purchases are appended to a
topic; a streaming job re-keys them by product name and keeps one total per
name (summed price, first id and currency, last-arrived timestamp) in a store
that readers can scan while the stream runs.

Every job here is a DataFrame plan.  The same operators take batch and
streaming DataFrames, so a backfill and the live job share their logic.

Subpackages:

* ``functions`` - column expressions (JSON field access, number checks,
  epoch milliseconds, trace-line formatting).
* ``sources``   - readers and writers: the landed topic, request batches,
  the versioned totals store, JSON Lines export, the file topic.
* ``operators`` - DataFrame -> DataFrame steps: re-keying, the purchase
  reduce, change streams, reports and audits.
* ``streaming`` - Structured Streaming jobs: live totals with a queryable
  store, resumable runs, continuous ingest.
* ``plans``     - whole jobs over a folder of tables, one function each.
"""

__version__ = "0.1.0"
