"""stagecraft: profile flat staging tables and load them into a validated normalized model.

The library is a set of functions from Spark DataFrames to DataFrames:

* ``sources``   -- typed readers for staging tables and raw sale extract lines, table writers
* ``functions`` -- column expressions (blank tests, flag conversion, text folding)
* ``operators`` -- generic relational, profiling, constraint, key and normalization operators
* ``plans``     -- the retail staging-to-model jobs built from those operators
* ``streaming`` -- Structured Streaming import of the sale extracts

Everything runs as built-in DataFrame operations so Catalyst can push filters and
projections into the Parquet scans; Python only runs inside Arrow-batched pandas UDFs
where Spark has no built-in equivalent (Unicode normalization) or per-key streaming state.
"""

__version__ = "0.1.0"
