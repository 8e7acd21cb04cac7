"""Files that tasks write and read themselves, in storage all executors share."""

from __future__ import annotations

import numpy as np
from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; a plain path or ``file:`` is local."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def flat_array(uri: str, dtype: str) -> np.ndarray:
    """A flat binary file as an array, memory-mapped where it is local."""
    files, path = locate(uri)
    if isinstance(files, fs.LocalFileSystem):
        size = files.get_file_info(path).size
        return np.memmap(path, dtype=dtype, mode="r") if size else np.zeros(0, dtype=dtype)
    with files.open_input_file(path) as source:
        return np.frombuffer(source.read(), dtype=dtype)


def forget(folder: str, name: str) -> None:
    """Remove a file or folder that this run stored in its own ``folder`` and no longer needs."""
    files, root = locate(folder)
    for path in (f"{root}/{name}", f"{root}/{name}.size"):
        kind = files.get_file_info(path).type
        if kind == fs.FileType.Directory:
            files.delete_dir(path)
        elif kind == fs.FileType.File:
            files.delete_file(path)
