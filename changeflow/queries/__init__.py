"""Predefined queries for the vehicle-signal deployment.

Each query takes a SparkSession and the folder containing the deployment's Parquet tables, and returns a DataFrame.
Queries that write output use a new folder under `spark.checkpoint.dir` and return the data read back from it.
"""
