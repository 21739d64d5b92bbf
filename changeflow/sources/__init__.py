"""Readers and writers for change feeds, sinks and tables on shared storage."""
