"""Operators that prepare a text corpus for language-model training.

Nothing else in the library depends on this package. Code that runs inside tasks is pickled by
value with the task closures, so executors don't need it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
