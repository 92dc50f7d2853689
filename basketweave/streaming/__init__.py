"""Structured Streaming jobs that incrementally update stored tables.

All jobs fully account for late data, so none uses a watermark. State is kept in
:class:`basketweave.sources.stored.StoredTable`, where it is queryable and not limited by memory.
"""
