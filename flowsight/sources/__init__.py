"""Readers and writers: flow files, dimensions, catalog, keyed tables."""
