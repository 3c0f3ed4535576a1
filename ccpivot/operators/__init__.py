"""Graph, clustering, scoring, search and validation operators over DataFrames."""
