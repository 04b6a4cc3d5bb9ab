"""marketlens: marketing, content and quality analytics as composable Spark DataFrame functions.

Every analysis is a lazy ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst prunes columns, pushes filters into the Parquet
scan and runs partial aggregation before each shuffle.
"""

__version__ = "0.1.0"
