"""Brute-force reference implementations of every job, independent of Spark and the library code."""
