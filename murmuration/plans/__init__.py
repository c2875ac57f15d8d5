"""Batch jobs and reports over a folder of tables, each returning a DataFrame.

Every public function here takes ``(spark, tables_dir)`` plus keyword
parameters, reads the tables it needs from ``tables_dir`` and returns a lazy
DataFrame, except the storage jobs, which write before they return.
"""
