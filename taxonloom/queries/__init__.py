"""Predefined queries: each takes a session and a folder of landed tables and returns a DataFrame.

A query that runs a job writes the job's output to a new folder in the shared workspace and reads it
back. Where the result can be expressed in SQL, a ``*_SQL`` constant next to the query holds the
DuckDB equivalent, over views named after the landed tables, and the tests compare the two.
"""
