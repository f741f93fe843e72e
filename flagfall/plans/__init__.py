"""Batch jobs, grouped by subject area. Each takes a SparkSession and an input directory and returns a DataFrame."""
