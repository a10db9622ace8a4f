"""Engagement analytics for podcasts, videos and newsletters, on Spark tables and streams."""

__version__ = "0.1.0"
