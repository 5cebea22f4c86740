"""Plain files in storage that the driver and all executors reach, beside what Spark writes."""

from __future__ import annotations

import os

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` (a folder name or a URI) and the path within it."""
    scheme, _, rest = path.partition(":")
    if not rest.startswith("/"):
        return fs.LocalFileSystem(), os.path.abspath(path)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)


def exists(path: str) -> bool:
    store, place = locate(path)
    return store.get_file_info(place).type != fs.FileType.NotFound


def move(source: str, target: str) -> None:
    """Rename a file or folder within one file system; the target must not exist."""
    store, place = locate(source)
    store.move(place, locate(target)[1])
