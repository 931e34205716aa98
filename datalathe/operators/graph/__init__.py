"""Undirected, unweighted graphs as DataFrames: structure, rankings and shortest paths."""
