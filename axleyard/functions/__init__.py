"""Column functions for paths, text, JSON records and rows stored as arrays of cells."""
