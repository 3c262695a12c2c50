"""Readers and writers for exports, lookups and stored tables."""
