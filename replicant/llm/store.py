"""Files that tasks write and read themselves, on any file system that Arrow can open."""

from __future__ import annotations

import re

from pyarrow import fs


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    if re.match(r"file:/(?!//)", uri):  # Hadoop writes local URIs with one slash
        uri = "file:///" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)
