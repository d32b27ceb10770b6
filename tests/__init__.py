"""Tests for the axleyard library."""
