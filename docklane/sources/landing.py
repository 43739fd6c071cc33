"""Executor-side file I/O for the landing folder, which Spark's writers cannot produce."""

from __future__ import annotations

import posixpath
import re
import shutil
from collections.abc import Callable
from typing import BinaryIO
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyarrow import NativeFile, fs

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Characters that would hide a file from Spark, allow path traversal, or fail to round-trip.
_UNSAFE_IN_NAME = re.compile(r"^[._]|[%:\\\x00-\x1f]")


def sanitize_path(path: str) -> str:
    """Make ``path`` relative and escape characters that would stop Spark from reading the file."""

    def escape(match: re.Match) -> str:
        return f"%{ord(match[0]):02X}"

    segments = path.removeprefix("/").split("/")
    return "/".join(_UNSAFE_IN_NAME.sub(escape, segment) or "%" for segment in segments)


class Folder:
    """A folder on any Arrow-supported file system, identified by its Spark URI."""

    def __init__(self, uri: str):
        parts = urlsplit(uri)
        if parts.scheme == "file":
            self._files = fs.LocalFileSystem()
            self.root = unquote(parts.path)
        else:
            scheme = _ARROW_SCHEMES.get(parts.scheme, parts.scheme)
            self._files, self.root = fs.FileSystem.from_uri(
                parts._replace(scheme=scheme).geturl()
            )

    def file_suffixes(self) -> list[str]:
        """List file paths recursively without the ``root`` prefix; ``[""]`` if root is a file."""
        if self._files.get_file_info(self.root).is_file:
            return [""]
        entries = self._files.get_file_info(fs.FileSelector(self.root, recursive=True))
        return [
            entry.path.removeprefix(self.root) for entry in entries if entry.is_file
        ]

    def open(self, name: str) -> NativeFile:
        """Open a file for reading."""
        return self._files.open_input_file(f"{self.root}/{name}")

    def create(self, name: str) -> NativeFile:
        """Open a new file for writing. Not atomic: readers can see a partially written file."""
        return self._files.open_output_stream(self._with_parent(name), compression=None)

    def take(self, source: Folder, name: str, new_name: str) -> None:
        """Move a file into this folder; a no-op if an earlier task attempt already moved it."""
        target = self._with_parent(new_name)
        try:
            self._files.move(f"{source.root}/{name}", target)
        except OSError:
            source_info, target_info = self._files.get_file_info(
                [f"{source.root}/{name}", target]
            )
            if source_info.is_file or not target_info.is_file:
                raise

    def put(self, name: str, content: BinaryIO) -> None:
        """Write a file atomically, even if the task runs twice."""
        temp_name = f"_incoming/{uuid4().hex}"
        with self.create(temp_name) as sink:
            shutil.copyfileobj(content, sink)
        self.take(self, temp_name, name)

    def _with_parent(self, name: str) -> str:
        path = f"{self.root}/{name}"
        self._files.create_dir(posixpath.dirname(path))
        return path


def open_uri(uri: str, folder_factory: Callable[[str], Folder] = Folder) -> NativeFile:
    """Open a file by its Spark URI. Pass a cached ``folder_factory`` to reuse connections."""
    parent, _, name = uri.rpartition("/")
    return folder_factory(parent).open(unquote(name))
