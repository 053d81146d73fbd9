"""Files on shared storage, reached by the addresses Spark uses.

Spark names folders with addresses such as ``file:///data``, ``hdfs://host/x``
or ``s3a://bucket/x``. Code that runs inside tasks and writes files of its own
opens them through ``open_storage``, so they land in the same place.
"""

from __future__ import annotations

import re

from pyarrow import fs


def open_storage(address: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``address``, and the path within it.

    A plain path means the local file system, as does ``file:`` with one or
    three slashes.
    """
    if re.match(r"^[a-zA-Z][\w+.-]*:", address) is None:
        return fs.LocalFileSystem(), address
    if address.startswith("file:"):
        return fs.LocalFileSystem(), "/" + address[5:].lstrip("/")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", address))
