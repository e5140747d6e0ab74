"""Subscriber-retention analytics on Spark: features, models, serving, drift and alerts."""

__version__ = "0.1.0"
