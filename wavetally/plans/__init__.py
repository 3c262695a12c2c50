"""Analyses, each exposed as a DataFrame transformation and an entry point for a data directory."""
