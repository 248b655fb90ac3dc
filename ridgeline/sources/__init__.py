"""Readers and writers for delimited text, catalogs, headed CSV and raw lines."""
