"""Scalar and aggregate column expressions using only Spark built-ins, with no Python UDFs."""
