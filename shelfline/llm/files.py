"""Files that tasks write to the shared checkpoint folder, in formats that Spark has no writer for.

A task names its files itself, so a repeated attempt never touches those of an
earlier one; only files that the attempt's result rows name are ever read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def locate(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder and the path in it; Hadoop writes local folders as file:/..."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def new_file(folder: str, ending: str) -> tuple[str, object]:
    """A new file's name within ``folder``, and the open file."""
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    name = uuid.uuid4().hex + ending
    return name, system.open_output_stream(f"{path}/{name}", compression=None)


def open_file(folder: str, name: str):
    """A file for random access; mapped into memory where it is local."""
    system, path = locate(folder)
    return system.open_input_file(f"{path}/{name}")
