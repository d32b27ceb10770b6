"""Utilities for processing data with skewed keys."""
