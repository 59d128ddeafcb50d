"""The analyses.  Each is a lazy function over input DataFrames, plus a ``*_job(spark, data_dir)``
runner that reads the raw tables under their declared schemas and performs the job's writes.

Reference SQL constants (``*_SQL``) state the same result in DuckDB's dialect over the raw tables
registered as views under their own names; the test-suite compares the two.
"""
