"""Churn analytics for a video subscription service, on Apache Spark."""

__version__ = "0.1.0"
