"""Files that Spark tasks write and read themselves, in the shared folder.

A task writes under a name of its own, so a repeated or lost attempt harms nothing. Its row in the job's
manifest, which Spark commits once per task, says which file counts.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI, and the path in it."""
    if "://" not in uri:
        uri = re.sub(r"^file:/*", "/", uri)
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def own_name(folder: str, suffix: str) -> str:
    """A name that no other attempt uses."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def create(path: str):
    """An output stream to a new file; its folder is made if need be."""
    files, place = store(path)
    files.create_dir(place.rpartition("/")[0], recursive=True)
    return files.open_output_stream(place, compression=None)


def open_file(path: str):
    files, place = store(path)
    return files.open_input_file(place)


def rename(old: str, new: str) -> None:
    """Moves a file that this run wrote; done already counts as done."""
    files, place = store(old)
    target = store(new)[1]
    if files.get_file_info(target).type == fs.FileType.NotFound or files.get_file_info(place).type != fs.FileType.NotFound:
        files.move(place, target)
