"""A PySpark retail sales mart that builds a star schema and reports from six operational tables."""

from tillhouse.plans.audit import Run
from tillhouse.sources.feed import Feed
from tillhouse.sources.lake import Lake

__all__ = ["Feed", "Lake", "Run"]
