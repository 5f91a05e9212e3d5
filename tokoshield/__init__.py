"""tokoshield: online-retail order scoring and warehouse jobs on Apache Spark.

The package scores order events against fraud rules with the same DataFrame
code in batch and in Structured Streaming, loads users, products and orders
into day-partitioned bronze tables, builds a star schema with four reporting
marts, and runs order, customer and message analytics as Spark jobs.

Layout:

* ``sources``   - readers for the operational tables and the order feed, and
                  the versioned table store every job writes through.
* ``functions`` - Column expressions: fraud rules, text helpers, calendar parts.
* ``operators`` - DataFrame -> DataFrame building blocks (decode, score,
                  merge, quality checks, ranking, graph and sketch operators).
* ``plans``     - the jobs: bronze, silver, gold, reports, message analytics,
                  synthetic data and models.
* ``streaming`` - the live detector and the monitors built on its output.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
