"""vitalframe: population-scale health-log analytics on Apache Spark.

Every job is a function from DataFrames to DataFrames (``operators``), built from
column expressions (``functions``) over tables read with declared schemas
(``sources``).  ``plans`` wires tables to operators as runnable jobs taking
``(spark, base_dir)``; ``streaming`` holds the Structured Streaming variants.
"""

__version__ = "0.1.0"
