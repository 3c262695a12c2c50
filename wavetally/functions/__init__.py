"""Scalar expressions built as Spark SQL strings."""
