"""Spark analytics for multi-year surveys."""
