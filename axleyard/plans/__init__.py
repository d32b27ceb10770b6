"""Predefined queries: each takes a session and a folder of input tables and returns a DataFrame.

Plans that write tables use an isolated warehouse under ``spark.checkpoint.dir``, so they never
modify their input. The ``*_sql`` modules provide equivalent DuckDB reference queries for the tests.
"""

__all__ = [
    "archives",
    "catalogs",
    "json_files",
    "links",
    "models",
    "profiles",
    "refreshes",
    "releases",
    "staged",
    "streams",
    "vehicles",
]
