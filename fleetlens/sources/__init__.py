"""Readers and writers: table scans, feed payload parsing, router responses and files."""
