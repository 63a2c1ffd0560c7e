"""Batch jobs. Each is a function that takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output publish a database to the `target` directory, which defaults to a new directory
under `spark.checkpoint.dir`. Jobs never modify their input files.
"""
