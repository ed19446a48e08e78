"""Structured Streaming jobs that keep a store up to date.

Each job takes streaming DataFrames and a store, and returns the started query. With a trigger `interval` such as
"1 minute" it runs until stopped; without one it processes all available data and terminates. Its `run_`
wrapper processes a directory of tables in the latter mode and returns the stored result.

No watermarks are used, because incidents can arrive months late and must still be counted.
"""
