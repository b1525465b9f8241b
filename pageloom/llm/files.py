"""Files that tasks read and write themselves, in the folders that Spark uses."""

from __future__ import annotations

import re

from pyarrow import fs


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address and the path in it; Hadoop's names for S3, s3a and s3n, are understood too."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))
