"""tidemark: keyed event streams and changelog tables on Spark.

Turns logs of upserts and deletes into current tables, keeps running totals
per key, joins those totals to reference data that is itself changing, and
publishes the result as a snapshot or as a restartable stream of changes.
Supporting jobs decode and encode framed Avro records, inspect the logs and
generate repeatable synthetic feeds.

Layout:

- ``sources``   declared schemas and readers for the landed topic tables
- ``functions`` column expressions (ids, card numbers, 32-bit wrapping, Avro)
- ``operators`` DataFrame-to-DataFrame building blocks (dedupe, latest per
  key, running aggregates, checks, wire decoding)
- ``plans``     the batch jobs, each a function of (spark, tables_dir)
- ``streaming`` the Structured Streaming jobs and their changelog sinks
"""

__version__ = "0.1.0"
