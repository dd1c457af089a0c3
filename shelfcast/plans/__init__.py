"""Predefined queries over a directory of tables.

Every public function here takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a
job with outputs write to a new scratch directory and return the data read back from it.
"""
