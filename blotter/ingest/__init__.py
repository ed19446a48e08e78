"""Incident ingestion and store maintenance jobs.

Each job takes DataFrames and a `Store`. Its `run_` wrapper applies it to an entire source and returns the stored
data. The store is located at `output`, which defaults to a new folder under `spark.checkpoint.dir`.
"""
