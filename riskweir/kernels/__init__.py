"""Small NumPy routines that run inside tasks, on data that Spark has already partitioned.

They are pickled by value with the task closure, so executors don't need this package installed.
"""

from pyspark import cloudpickle

from riskweir.kernels import forest_levels, isolation_tree, leaf_masks, range_sums

for _kernel in (forest_levels, isolation_tree, leaf_masks, range_sums):
    cloudpickle.register_pickle_by_value(_kernel)
