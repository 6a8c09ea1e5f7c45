"""Pipelines and reports over the logs, each a function of (spark, folder)."""
