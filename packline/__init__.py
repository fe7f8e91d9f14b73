"""Packhouse production, traceability and stock analytics on Spark.

The package turns the tables a fruit packhouse ERP exports (receptions, dump
queue, packed pallet items, warehouse movements, sales orders and harvest
forecast forms) into production indicators, pallet traceability and
cold-room stock reports. Every job is a Spark DataFrame plan; Python only
builds the plan.

Layout:
  sources/    reading, validating and merging the raw tables
  functions/  column expressions shared by the jobs
  operators/  generic DataFrame operators (dedupe, latest row, trees, graphs)
  plans/      the business jobs, each a function of (spark, root)
  streaming/  incremental versions of three jobs on Structured Streaming
"""

__version__ = "0.1.0"
