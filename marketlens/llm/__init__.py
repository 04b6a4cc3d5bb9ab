"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``queries`` applies them
to the tables of a data folder. Nothing else in the library imports this package.

Functions of this package that run in Python workers are sent along with their
code, so executors need no copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
