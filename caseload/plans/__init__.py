"""Batch jobs, grouped by lakehouse layer.

Each job takes a SparkSession and a directory of input tables and returns a DataFrame. Its
transformation is a separate function that takes DataFrames, so it works with any data source.
"""
