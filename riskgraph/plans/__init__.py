"""Spark job definitions.

A job is a function that takes `(spark, data_dir)` and returns a DataFrame. It reads its input
tables from `data_dir`; jobs that write output also take an `output_dir`. Each job is defined
alongside its transformations, which take and return DataFrames.
"""
