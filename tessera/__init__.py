"""tessera: Spark-native order marts, market analytics, data quality and data-operations analytics.

Every operator is a function from DataFrames (plus keyword parameters) to a DataFrame. Nothing reads the
clock: run times are explicit ``as_of`` parameters. Jobs in :mod:`tessera.plans` read a folder of Parquet
tables and compose the operators; :mod:`tessera.streaming` holds the Structured Streaming twins.
"""

__version__ = "0.1.0"
