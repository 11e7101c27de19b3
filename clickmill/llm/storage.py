"""Files of our own formats in shared storage, written and read by Spark tasks.

Tasks write under names of their own, and only files listed in a table that
Spark has committed are ever read, so a task that is retried or runs twice
leaves nothing but an unread file behind.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a folder or file named as Spark names it."""
    local = re.match(r"(?:file:/*)?(/.*|[^:]*$)", uri)
    if local:
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


def new_file(folder: str, partition: int, suffix: str) -> str:
    """A fresh file name for one attempt of one task; makes the folder if it is missing."""
    store, path = locate(folder)
    store.create_dir(path, recursive=True)
    return f"{folder}/part-{partition:06d}-{uuid.uuid4().hex}{suffix}"
