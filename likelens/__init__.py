"""likelens: engagement, sales and text analytics as Spark DataFrame jobs.

The package is organised by layer:

* ``sources``   -- declared schemas and readers/writers (parquet, text folders, JDBC).
* ``functions`` -- column expressions (UTC calendar helpers, tokenising, id checks, formatting).
* ``operators`` -- reusable DataFrame -> DataFrame building blocks (dedupe, daily counts,
  moving averages, top-k, ordered positions, data-quality checks, graph iterations, merges).
* ``plans``     -- the analyses themselves, each a lazy function over input DataFrames plus a
  ``*_job(spark, data_dir)`` runner that reads the tables and performs any required writes.
* ``streaming`` -- Structured Streaming versions of the like and word analyses.
"""

__version__ = "0.1.0"
