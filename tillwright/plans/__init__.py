"""Reports and batch jobs, grouped by source feed.

Each module provides DataFrame transformations that work on any table, followed by their
``*_query(spark, data_dir)`` wrappers, which read the standard tables from a data directory.
"""
