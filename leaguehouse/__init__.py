"""Football-feed warehouse and league analytics on Apache Spark.

The package reads raw football API responses, validates and flattens them with
DataFrame expressions, appends them to a five-table star schema without creating
duplicates on rerun, and answers league questions (tables, scorers, form,
head-to-head, trends, ratings) over the stored tables.

Sub-packages:

* ``sources``   - landed responses, the REST data source, Parquet and JDBC tables.
* ``functions`` - reusable column expressions (JSON leaves, results, dates).
* ``operators`` - lazy ``DataFrame -> DataFrame`` building blocks and reports.
* ``plans``     - jobs that write: the warehouse load, merges, round trips.
* ``streaming`` - Structured Streaming versions of ingestion and live tables.
"""
