"""List files that Spark's readers ignore: empty files and those with a path component starting with ``_`` or ``.``.

This module runs on executors and imports nothing else from the package.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from fnmatch import fnmatchcase

import pyarrow as pa
from pyarrow import fs

LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "modificationTime": pa.timestamp("us", "UTC"),
        "length": pa.int64(),
        "content": pa.binary(),
    }
)
# Hadoop writers stage uncommitted files here.
_HADOOP_TEMP_FOLDER = "_temporary"
_ENTRIES_PER_BATCH = 10_000


def list_top_level(
    root: str, pattern: str, _: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the folders and ignored files directly under ``root``, or ``root`` itself if it is an ignored file."""
    filesystem, root_path = _resolve_filesystem(root)
    entries = [filesystem.get_file_info(root_path)]
    if not entries[0].is_file:
        entries = filesystem.get_file_info(fs.FileSelector(root_path))
    rows = [
        _entry_to_row(entry)
        for entry in entries
        if not entry.is_file or _is_skipped_by_spark(entry, root_path, pattern)
    ]
    yield from pa.Table.from_pylist(rows, LISTING_SCHEMA).to_batches(_ENTRIES_PER_BATCH)


def find_overlooked(
    root: str, pattern: str, with_content: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Recursively search the entries from ``list_top_level`` and yield the files that Spark ignores."""
    filesystem, root_path = _resolve_filesystem(root)
    for input_row in (row for batch in batches for row in batch.to_pylist()):
        selector = (
            fs.FileSelector(input_row["path"], recursive=True)
            if input_row["is_folder"]
            else [input_row["path"]]
        )
        for entry in filesystem.get_file_info(selector):
            if entry.is_file and _is_skipped_by_spark(entry, root_path, pattern):
                row = _entry_to_row(entry)
                if with_content:
                    with filesystem.open_input_stream(
                        entry.path, compression=None
                    ) as stream:
                        row["content"] = stream.read()
                yield pa.RecordBatch.from_pylist([row], LISTING_SCHEMA)


def _resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified Hadoop path, which unlike a URI is not percent-encoded."""
    scheme, authority, path = re.fullmatch(
        r"([\w+.-]+):(//[^/]*)?(.*)", root, re.DOTALL
    ).groups()
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{authority or '//'}/"
    )
    return filesystem, base_path.rstrip("/") + path


def _is_skipped_by_spark(file: fs.FileInfo, root_path: str, pattern: str) -> bool:
    path_parts = [*file.path.removeprefix(root_path).split("/"), file.base_name]
    is_hidden = any(
        part.startswith(".") or (part.startswith("_") and "=" not in part)
        for part in path_parts
    )
    return (
        (is_hidden or file.size == 0)
        and fnmatchcase(file.base_name, pattern)
        and _HADOOP_TEMP_FOLDER not in path_parts
    )


def _entry_to_row(entry: fs.FileInfo) -> dict:
    return {
        "path": entry.path,
        "is_folder": not entry.is_file,
        "modificationTime": entry.mtime,
        "length": entry.size,
    }
