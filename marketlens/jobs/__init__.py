"""Entry points over a data folder.

Every function here takes ``(spark, data_dir)``: it reads the named tables
from ``data_dir`` and returns the analysis as a lazy DataFrame. Jobs that
store results write below ``marketlens.output.dir`` when set, else below
the session's ``spark.checkpoint.dir``.
"""
