"""File access from executor tasks, where the Hadoop FileSystem API is unavailable.

Paths are fully qualified in Hadoop's format. PyArrow supports local and mounted directories, S3 and
Google Cloud Storage natively, and HDFS through libhdfs.
"""

import re

from pyarrow import ArrowException
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType

# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
_FILESYSTEM_CACHE: dict[str, tuple[FileSystem, str]] = {}


def resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to its file system and the path within that file system."""
    scheme, host, uri_path = re.fullmatch(r"(?s)(\w+):(?://([^/]*))?(.*)", path).groups(
        ""
    )
    root_uri = f"{_SCHEME_ALIASES.get(scheme, scheme)}://{host}/"
    if root_uri not in _FILESYSTEM_CACHE:
        _FILESYSTEM_CACHE[root_uri] = FileSystem.from_uri(root_uri)
    fs, base_path = _FILESYSTEM_CACHE[root_uri]
    return fs, base_path.rstrip("/") + uri_path


def is_reachable(directory: str) -> bool:
    """Return whether PyArrow can access a qualified directory. Some file systems are Hadoop-only."""
    try:
        fs, fs_path = resolve_path(directory)
        return fs.get_file_info(fs_path).type == FileType.Directory
    except (ArrowException, OSError, ImportError, ValueError):
        return False


def list_entries(directory: str) -> list[FileInfo]:
    """List a directory, excluding names Spark's readers ignore. Return ``[]`` if it is missing."""
    fs, fs_path = resolve_path(directory)
    entries = fs.get_file_info(FileSelector(fs_path, allow_not_found=True))
    return [
        entry
        for entry in entries
        if not re.match(r"\.|_[^=]*$|.*\._COPYING_$", entry.base_name)
    ]
