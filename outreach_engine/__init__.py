"""Outreach analytics on Spark.

Companies arrive from spreadsheet exports, are enriched through a language
model client that the caller supplies, yield contacts and versioned email
drafts, and are reviewed, sent and answered.  Every job here is a function
from DataFrames to DataFrames (or a small job that reads tables, runs those
functions and writes the next table state to a new location).
"""

__all__ = ["schemas", "session"]
