"""Operators that turn a raw text corpus into training data.

Each module defines one operator, and ``queries`` applies them to the corpus tables. Spark handles
partitioning, joins and aggregation; within a task, NumPy processes chunks of bounded size.
"""

import sys

from pyspark import cloudpickle

# Pickle the task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
