"""epicast: weekly case-surveillance and forecasting jobs on Spark.

The package turns raw case notifications and landed weather responses into
gap-free weekly series, feature tables, forecasts and forecast reports. Every
operator takes and returns lazy Spark DataFrames so that Catalyst plans the
whole job; only fitted models and scalar settings ever reach the Spark driver.

Layout:

* ``functions`` - column expressions (key cleaning, date parsing, calendar).
* ``sources``   - declared schemas, table readers and sinks.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - named end-to-end jobs over a folder of tables.
* ``streaming`` - incremental, restartable versions of the ingest jobs.
"""

__version__ = "0.1.0"
