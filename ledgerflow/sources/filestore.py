"""Opening byte files of the shared store from inside tasks, whatever its scheme.

Paths without a scheme and ``file:`` URIs are folders every executor mounts;
``hdfs:``, ``s3:``, ``gs:`` and ``abfs:`` URIs go to their own store. Any
other scheme is refused, so output never lands in a local folder that merely
looks like the target.
"""

from __future__ import annotations

import os
import re
import uuid

from pyarrow import NativeFile
from pyarrow import fs as pafs


def locate(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system that holds ``uri`` and the path inside it."""
    scheme = re.match(r"([A-Za-z][A-Za-z0-9+.-]*):", uri)
    if scheme is None:
        return pafs.LocalFileSystem(), os.path.abspath(uri)
    if scheme[1].lower() == "file":
        return pafs.LocalFileSystem(), "/" + uri[len(scheme[0]):].lstrip("/")
    return pafs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def mounted_path(uri: str) -> str | None:
    """The path of ``uri`` in a mounted folder; None if another store holds it."""
    store, path = locate(uri)
    return path if isinstance(store, pafs.LocalFileSystem) else None


def open_input(uri: str) -> NativeFile:
    """The file ``uri`` for reading from any place in it."""
    store, path = locate(uri)
    return store.open_input_file(path)


def publish(store: pafs.FileSystem, temporary: str, final: str) -> None:
    """Give a finished file its name; a repeated task replaces its own file."""
    store.move(temporary, final)


class OutputFile:
    """A file written under a temporary name that ``publish`` makes final.

    ``handle`` takes bytes. On mounted folders it can seek, elsewhere not.
    """

    def __init__(self, uri: str):
        self.final = uri
        self.store, self.path = locate(uri)
        self.temporary = f"{self.path}.tmp-{uuid.uuid4().hex}"
        self.store.create_dir(os.path.dirname(self.path), recursive=True)
        self.handle = open(self.temporary, "wb") if isinstance(self.store, pafs.LocalFileSystem) \
            else self.store.open_output_stream(self.temporary, compression=None)

    def write(self, data: bytes) -> None:
        self.handle.write(data)

    def publish(self) -> int:
        """Close the file, give it its name and return its size."""
        self.handle.close()
        publish(self.store, self.temporary, self.path)
        return self.store.get_file_info(self.path).size

    def reopen(self):
        """The published file for reading."""
        return self.store.open_input_stream(self.path, compression=None)
