"""Daily currency prices and weekly search interest on Spark, from uploaded CSV files to SQL tables."""

import sys

from pyspark import cloudpickle

# Pickle the functions that run inside tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
