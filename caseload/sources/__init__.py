"""Readers for stored tables, delimited files and the lines of delivered files."""
