"""Spark jobs for a site where users review local businesses."""

__version__ = "0.1.0"
