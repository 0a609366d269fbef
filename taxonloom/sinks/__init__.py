"""Idempotent writers that produce the same output across job restarts."""
