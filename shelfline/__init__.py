"""shelfline: Spark jobs for a retail product-catalog feed.

The feed lands raw API replies (category trees, paged category listings,
UPC searches and trending lists) as tables.  shelfline turns them into
typed rows, validates them, merges them into a product catalog, keeps a
ranked trending history, and reports on prices, stock and data quality.
Every job is a DataFrame plan; nothing is collected to the driver.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run in Python workers (the text-key UDF,
# the stateful stock-alert function) are shipped by value, so executors
# need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
