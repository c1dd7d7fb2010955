"""Readers and writers: the feed as a stream source and sink, the given tables,
and the storage layout of landed, sessions and daily model tables."""
