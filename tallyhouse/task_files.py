"""Direct file I/O from tasks, for cases that Spark's readers and writers do not support.

Spark skips empty files and names that start with a dot or an underscore, and it chooses its own
output file names. Tasks access the same file systems through Arrow.
"""

import posixpath
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from urllib.parse import quote, urlencode, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tallyhouse.storage import Storage

_BYTES_PER_CHECKSUM = 512


def resolve_task_uri(spark: SparkSession, path: str) -> str:
    """Return a URI for ``path`` that Arrow can open on any executor. It contains no credentials."""
    storage = Storage(spark, path)
    scheme, _, location = storage.full_name().partition(":")
    if not scheme.startswith("s3"):
        return f"{scheme}:{quote(location, '/:@')}"
    endpoint = storage.setting("fs.s3a.endpoint") or ""
    endpoint_url = urlsplit(endpoint if "//" in endpoint else f"//{endpoint}")
    options = {
        "scheme": endpoint_url.scheme,
        "endpoint_override": endpoint_url.netloc,
        "region": storage.setting("fs.s3a.endpoint.region"),
    }
    return f"s3:{quote(location)}?{urlencode({name: value for name, value in options.items() if value})}"


def resolve_new_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the task URI of an output folder, which must not exist yet."""
    if Storage(spark, folder).exists():
        raise FileExistsError(f"The output folder exists: {folder}")
    return resolve_task_uri(spark, folder)


class TaskFiles:
    """Access to files under a URI from ``resolve_task_uri``. Keys are paths relative to that URI."""

    def __init__(self, uri: str):
        self.uri = uri
        self._location: tuple[fs.FileSystem, str] | None = None

    def _locate(self, key: str) -> tuple[fs.FileSystem, str]:
        """Return the file system and path for ``key``, connecting lazily from within the task."""
        filesystem, root = self._location = self._location or fs.FileSystem.from_uri(
            self.uri
        )
        return filesystem, f"{root}/{key}" if key else root

    def exists(self, key: str) -> bool:
        filesystem, path = self._locate(key)
        return filesystem.get_file_info(path).is_file

    def open(self, key: str = "") -> pa.NativeFile:
        """Open a file for random-access reads."""
        filesystem, path = self._locate(key)
        return filesystem.open_input_file(path)

    def children(self, key: str) -> list[fs.FileInfo]:
        """List a folder non-recursively, including hidden and empty files."""
        filesystem, path = self._locate(key)
        return filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))

    @contextmanager
    def writing(self, key: str) -> Iterator[pa.NativeFile]:
        """Atomically create or overwrite a file, so that partial writes are never visible.

        Each attempt uses its own hidden temporary file, so retrying a failed attempt is safe.
        """
        filesystem, path = self._locate(key)
        folder, name = posixpath.split(path)
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.draft"
        filesystem.create_dir(folder)
        try:
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as stream:
                yield stream
            crc_key = posixpath.join(posixpath.dirname(key), f".{name}.crc")
            if isinstance(filesystem, fs.LocalFileSystem) and self.exists(crc_key):
                with filesystem.open_input_stream(
                    temp_path, None
                ) as data_file, self.writing(crc_key) as crc_file:
                    _write_checksums(data_file, crc_file)
            filesystem.move(temp_path, path)
        except BaseException:
            with suppress(OSError):
                filesystem.delete_file(temp_path)
            raise


def _write_checksums(data_file: pa.NativeFile, crc_file: pa.NativeFile) -> None:
    """Write the CRC sidecar file that Hadoop uses to verify files it wrote to a local disk."""
    crc_file.write(b"crc\0" + _BYTES_PER_CHECKSUM.to_bytes(4))
    while chunk := data_file.read(_BYTES_PER_CHECKSUM):
        crc_file.write(zlib.crc32(chunk).to_bytes(4))
