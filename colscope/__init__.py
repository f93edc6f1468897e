"""colscope: column profiling and data-quality checks on Spark.

Profiles every column of a set of tables, keeps the profiles as a history,
compares runs to detect drift, derives checks from a profile, runs check
suites and publishes findings. Every operator is a function from DataFrames
to DataFrames built from Spark's own relational operators.
"""

__version__ = "0.1.0"
