"""Spark job definitions.

A job is a function that takes a SparkSession and the input data directory and returns a DataFrame.
Jobs that write output also accept a ``Warehouse``; if none is given, they write to a new directory
under ``spark.checkpoint.dir``. Jobs are composed of transformations that take and return DataFrames.
"""
