"""End-to-end jobs, each a function that takes `(spark, data_dir)` and returns a DataFrame.

The data directory is treated as read-only. A job that writes tables creates its own warehouse in
the cluster's shared directory and returns the data read back from it.
"""
