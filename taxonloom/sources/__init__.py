"""Readers that load landed tables, files and service responses into typed DataFrames."""
