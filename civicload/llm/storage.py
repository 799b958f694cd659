"""Access to files in the cluster's shared storage."""

from __future__ import annotations


def filesystem(path: str):
    """The Arrow file system of a path or URI, and the path within it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)
