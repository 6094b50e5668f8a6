"""rillet: stream and table processing on Spark DataFrames.

The package moves topic records, files and database rows through typed
DataFrames, computes event-time and processing-time windows with
watermarks and late-data routing, joins streams to lookup and versioned
tables, keeps per-key running state and changelogs, and exposes user
scalar, table and aggregate functions to SQL.

Layout:
  sources/    readers for topics, files, JDBC tables and catalogs
  sinks/      writers: topics, files, JDBC append and upsert, custom writers
  functions/  column expressions: sensor-line parsing, JSON decoding,
              tokens, time conversions, external type mapping, user functions
  operators/  DataFrame operators: chunked ordered scans, windows and
              lateness, as-of joins, changelogs, de-duplication
  streaming/  Structured Streaming jobs: replayable sources, keyed state,
              upserts, multi-sink pipelines
  plans/      the named jobs, each a function (spark, data_dir) -> DataFrame
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
