"""Opening files on executors from the paths Spark reports."""

from __future__ import annotations

import re


def filesystem_for(path: str):
    """``(pyarrow filesystem, path inside it)`` for a Spark/Hadoop path or URI.

    Spark reports local files as ``file:/a/b`` or ``file:///a/b``; other
    schemes (``hdfs://``, ``s3://`` ...) go to pyarrow's URI resolution.
    """
    import pyarrow.fs as pafs

    if path.startswith("file:") or "://" not in path:
        local = re.sub(r"^file:(//)?", "", path)
        if not local.startswith("/"):
            local = "/" + local
        return pafs.LocalFileSystem(), local
    return pafs.FileSystem.from_uri(path)
