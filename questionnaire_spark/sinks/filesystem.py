"""Opening files of shared storage from tasks, by the address that Spark uses for them."""

from __future__ import annotations

import re

from pyarrow import fs


def file_system(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address such as ``hdfs://host/dir`` and the path within it.

    A path without a scheme, or with ``file:``, is a mounted folder. An address
    that cannot be opened from Python raises, so nothing is ever written to a
    local disk in its place.
    """
    if not re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", address):
        return fs.LocalFileSystem(), address
    if address.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", address)
    return fs.FileSystem.from_uri(address)
