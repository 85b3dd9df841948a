"""Spark jobs for an airline's crew roster feed and the crew table it populates."""

__version__ = "0.1.0"
