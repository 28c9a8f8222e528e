"""Readers and writers: the table catalog, the feed, the stores and CSV."""
