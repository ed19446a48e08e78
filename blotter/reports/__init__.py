"""Reports on the stored incidents.

Each report is a DataFrame transformation. Its `run_` wrapper applies it to a full source.
"""
