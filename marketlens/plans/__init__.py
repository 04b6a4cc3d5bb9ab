"""The named analyses, one module per subject area.

Each analysis is a function of DataFrames. Where its result can be stated as
a single SQL query over the source tables, the module also holds that SQL as
a constant named ``<ANALYSIS>_SQL``; the tests run it in DuckDB and compare.
"""
