"""Sales analytics on Spark: reports, profiling, data quality, models and forecasts.

Every public function takes Spark DataFrames (or a ``SalesTables`` bundle) and returns
lazy DataFrames; only model fitting runs jobs eagerly. ``salescope.entrypoints`` wraps each
job as ``fn(spark, tables_path)`` for command-line and scheduled use.
"""

__version__ = "0.1.0"
