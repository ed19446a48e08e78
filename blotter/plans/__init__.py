"""Pipelines that compose sources, operators and jobs: the batch run, report requests and individual steps."""
