"""Files that executors write to and read from shared storage themselves.

Paths are those of any store that pyarrow knows (a local or mounted folder,
``hdfs://``, ``s3://``, ...).  Every attempt of a task writes under a name of its own; the
table of names that Spark commits afterwards says which files count, so a task that ran
twice does no harm.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def place(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path within it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(path)


def new_name(folder: str, part: int, ending: str) -> str:
    """A name in ``folder`` that no other attempt uses; names sort by ``part``."""
    return f"{folder.rstrip('/')}/part-{part:06d}-{uuid.uuid4().hex}{ending}"


def create(path: str):
    """Open a new file for writing, with its folder."""
    store, inner = place(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    return store.open_output_stream(inner, compression=None)


def read(path: str):
    """Open a file for reading at any position."""
    store, inner = place(path)
    return store.open_input_file(inner)
