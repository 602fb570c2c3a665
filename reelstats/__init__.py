"""reelstats: movie catalogue and rating analytics on Spark DataFrames.

The package is organised by what a piece of code does:

* ``sources``   fixed-schema readers, delivered-CSV parsing, Parquet writers
* ``functions`` Column expressions (release year, profit, word counts, ...)
* ``operators`` reusable relational building blocks (joins, top-per-group, merges)
* ``plans``     the analytics and data-quality questions, DataFrame in, DataFrame out
* ``streaming`` Structured Streaming jobs over arriving rating rows and catalogue files
* ``jobs``      entry points taking ``(spark, base_dir)`` that load the tables and run a plan
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
