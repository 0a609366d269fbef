"""Spark jobs for biological sample, sequencing and genome annotation metadata."""

__version__ = "0.1.0"
