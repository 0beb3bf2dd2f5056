"""Readers and writers: hit tables, taxonomy, clustering lines, pair tables."""
