"""Readers and writers: stored tables, click archives and click streams."""
