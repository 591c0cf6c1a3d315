"""Structured Streaming jobs for incoming CSV files and customer updates."""
