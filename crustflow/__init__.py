"""crustflow: cleaning and metrics for pizza-delivery operations on Spark.

The library turns raw operational tables (order lines, delivery rows, courier
sign-ups and the menu) into typed, cleaned DataFrames and computes order,
courier and delivery metrics from them. Every job is a lazy Spark plan built
from DataFrame operations, so the same code runs on a laptop and a cluster.

Sub-packages:

* ``sources``   - declared schemas, raw-table readers and catalog writers
* ``functions`` - reusable column expressions (placeholders, units, rounding, time)
* ``operators`` - generic DataFrame operators (cleaning, list splitting, statistics)
* ``plans``     - the jobs: cleaning, order metrics, delivery metrics, quality
                  reports and analytics, each a function of ``(spark, data_dir)``
* ``streaming`` - Structured Streaming versions of ingestion, cleaning and counts
"""

__version__ = "0.1.0"
