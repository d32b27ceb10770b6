"""Readers for landing folders, zip archives, JSON files and exported tables."""
