"""Readers for the eight sources and table writers, for any file system that Spark supports."""
