"""Batch jobs. Each takes a SparkSession and a location and returns a DataFrame; its transformations work on any DataFrames."""
