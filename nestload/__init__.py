"""nestload: turn nested JSON and XML records into linked, analysis-ready tables on Spark.

The package reads raw API pages, landed JSON-lines files and nested DataFrames, flattens
objects, moves arrays into child tables, infers and evolves column types under explicit
contracts, and loads the results by append, replace or key-based merge into files or JDBC
databases, with incremental cursors and a queryable load ledger.

Layout:
  functions/  column expressions: name normalization, date helpers, row ids and keys
  sources/    readers that turn raw pages, bodies and files into record DataFrames
  operators/  normalization, type profiling, merge, cursors, contracts and checks
  sinks/      the ledger-gated warehouse, JSON-lines files and JDBC targets
  plans/      whole jobs per source, built from the pieces above
  streaming/  Structured Streaming forms of the merge jobs
"""

__all__ = ["session"]
