"""shoplake: e-commerce clickstream analytics on Apache Spark.

Raw shop events (view, cart, purchase, ...) are refined through three
layers: Bronze (landed CSV records), Silver (typed, cleaned events,
partitioned by event date) and Gold (daily product metrics, partitioned by
processing date).  On top of the layers sit profiling, exploration,
distribution, session, cohort and basket reports, all written as Spark
DataFrame plans so that they scale with the cluster.

Package layout:

* ``shoplake.functions``  column expressions (time parsing, categories, money)
* ``shoplake.operators``  DataFrame -> DataFrame building blocks
* ``shoplake.sources``    readers and writers (CSV, Parquet, landing lines, JDBC)
* ``shoplake.plans``      whole jobs and reports over a folder of tables
* ``shoplake.streaming``  Structured Streaming ingestion and running counts
"""

__version__ = "0.1.0"
