"""Spark pipelines that ingest daily price bars and news headlines from vendors and produce next-day predictions."""

__version__ = "0.1.0"
