"""Files that tasks write to and map from the folder all executors share."""

from __future__ import annotations

import os
import re
import tempfile

import pyarrow as pa
from pyarrow import fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def new_file(path: str) -> pa.NativeFile:
    """A new file for writing, with its folder; any file system that Arrow knows."""
    system, name = _located(path)
    system.create_dir(os.path.dirname(name), recursive=True)
    return system.open_output_stream(name)


def mapped_file(path: str) -> pa.NativeFile:
    """The file mapped into memory, so that only the pages used are read and none are copied.

    A file in remote storage is first copied to the task's temporary folder; the copy has no
    name any more once it is mapped, so its space is freed with the mapping.
    """
    system, name = _located(path)
    if isinstance(system, fs.LocalFileSystem):
        return pa.memory_map(name)
    with tempfile.NamedTemporaryFile() as copy:
        with system.open_input_stream(name) as source:
            while block := source.read(16 << 20):
                copy.write(block)
        copy.flush()
        return pa.memory_map(copy.name)
