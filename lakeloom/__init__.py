"""lakeloom: raw CSV feeds to medallion tables, features, models and scored requests on Spark.

Subpackages:

* ``functions`` - column expressions: strict number parsing, text features, dates.
* ``sources``   - landed CSV files, the layered table catalog, load history.
* ``plans``     - the laptop and churn track transformations (bronze, silver, gold, features).
* ``operators`` - reusable DataFrame operators: profiling, dedup and upserts, splits,
  encodings, metrics, run tracking, the model registry and scoring requests.
* ``models``    - ``pyspark.ml`` model fitting, saving, loading and search.
* ``streaming`` - Structured Streaming ingest and running aggregates.
* ``jobs``      - ready-to-run jobs that take a folder of source tables.
"""
