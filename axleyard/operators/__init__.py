"""Batch jobs, implemented as functions that take DataFrames and a warehouse."""
