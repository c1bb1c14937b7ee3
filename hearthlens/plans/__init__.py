"""Batch jobs. Each takes a SparkSession and the survey data directory, and returns a DataFrame."""
