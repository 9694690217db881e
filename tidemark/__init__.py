"""tidemark: order analytics on Spark.

Turns landed order and change-event feeds into analytics-ready tables:
incremental JSON ingestion, data-quality rules that warn, drop or fail,
current-state (SCD1) and full-history (SCD2) change application, a star
schema with stable surrogate keys, and the reports built on it.

Layout:
  functions/   column-level helpers (timestamp parsing, keys, money)
  operators/   reusable DataFrame -> DataFrame operators (quality rules,
               change application, skew-safe joins, audits, sketches)
  sources/     reading tables and raw feed lines, landing and ingesting files,
               the versioned table store
  plans/       the order model: validation, silver, gold and reports
  streaming/   micro-batch maintenance of the model and refresh jobs
  jobs         one callable per named query, taking (spark, tables_dir)
"""

__version__ = "0.1.0"
