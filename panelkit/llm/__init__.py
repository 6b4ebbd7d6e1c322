"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes a DataFrame and returns one; the functions named after a
job take ``(spark, base_dir)`` and read ``<base_dir>/<table>.parquet``.

Functions that run in Python workers are shipped by value, so executors do not
need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
