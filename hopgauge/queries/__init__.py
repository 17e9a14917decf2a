"""Predefined jobs that run on a folder containing the four input tables.

Every public function takes ``(spark, folder)`` and returns a DataFrame. Jobs that need a store,
a landing folder or an inbox create a new one under ``spark.checkpoint.dir``. The ``sql`` folder
contains plain SQL reference queries that the tests compare the job results against.
"""
