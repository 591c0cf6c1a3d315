"""Reusable column expressions that run natively in Spark's generated code."""
