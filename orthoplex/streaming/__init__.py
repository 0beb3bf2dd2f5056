"""Structured Streaming jobs that keep hit tables and reports current."""
