"""Operators that prepare text, web pages and embeddings as training data for language models.

The rest of the library doesn't depend on this package.
"""
