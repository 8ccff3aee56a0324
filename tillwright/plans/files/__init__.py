"""Jobs that read, validate and load raw files from drop folders.

``files`` has one row per file and comes from ``sources.folders.read_folder`` or a packed file table.
"""
