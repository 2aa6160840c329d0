"""ferrywell: Spark jobs that turn mail exports, drive listings, landed files and
speech-to-text responses into normalized tables and reports.

Every operator is a plain function from DataFrames to DataFrames, built from
Spark SQL expressions so that Catalyst can prune, push down and fuse them.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
