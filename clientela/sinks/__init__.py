"""Sinks with atomic commits, so an interrupted job never leaves a partially written table."""
