"""Tillstar turns a retail chain's messy sales records into a validated star schema on Spark."""

__version__ = "0.1.0"
