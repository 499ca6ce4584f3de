"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and column names and works on all rows; the
functions named after a report take ``(spark, tables_dir)`` and apply an operator
to the stored tables. Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Ship the package's functions to Python workers by value, so that they run on
# executors where the package itself is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
