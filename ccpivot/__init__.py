"""Correlation clustering of large undirected graphs on Spark DataFrames.

Given a table of similar pairs (edges), the library groups vertices with seeded
parallel PIVOT, scores any clustering by its disagreements, searches seeds for
the best clustering, and validates supplied clusterings and matchings. Every
operator is a function from DataFrames to DataFrames built from Spark's own
joins, aggregates and windows; no row passes through Python.
"""

__version__ = "0.1.0"
