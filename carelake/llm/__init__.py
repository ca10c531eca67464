"""Preparing text corpora for language-model training.

Each module holds one operator with a general interface; ``jobs`` applies them
to the tables of a data folder. Functions of this package are sent to the
executors with the job, so it need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
