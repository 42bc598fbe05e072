"""Readers and writers: listing tables, column files, LibSVM, lookups, keyed tables."""
