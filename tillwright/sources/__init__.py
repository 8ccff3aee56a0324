"""Readers and writers for input tables, drop folders, CSV, workbooks, exports and stored tables."""
