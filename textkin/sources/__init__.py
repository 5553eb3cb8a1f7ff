"""Readers and writers for folders, tables, result files and message topics."""
