"""Batch jobs. Each takes a SparkSession, the input directory and optional settings, and returns a DataFrame.

The `sql` directory holds reference queries for the jobs, as far as SQL can express them; the tests compare the two.
"""
