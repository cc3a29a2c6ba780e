"""Files that tasks read and write themselves, on storage that all machines share."""

from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

# Hadoop's names of file systems that Arrow calls otherwise.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Hadoop spells it, and the path within that file system."""
    scheme, separator, rest = location.partition(":/")
    if not separator or "/" in scheme:
        return fs.LocalFileSystem(), location
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_SCHEMES.get(scheme, scheme)}:/{quote(rest, '/:@')}"
    )


def create(location: str) -> pa.NativeFile:
    """Open a new file for writing, in a folder that is made if need be."""
    file_system, path = resolve(location)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None, buffer_size=2**20)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for reading at any offset."""
    file_system, path = resolve(location)
    return file_system.open_input_file(path)
