"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark can read."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the Hadoop file system for ``root``. All names are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path("").getFileSystem(self._settings)
        self._reserved: set[str] = set()

    def _path(self, name: str):
        return self._hadoop.Path(f"{self.root}/{name}")

    def full_name(self) -> str:
        """Return the fully qualified path of ``root``, including its scheme and authority."""
        return self._files.makeQualified(self._path("")).toString()

    def setting(self, key: str) -> str | None:
        return self._settings.get(key)

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._path(name))

    def is_file(self, name: str = "") -> bool:
        return self._files.getFileStatus(self._path(name)).isFile()

    def size(self, name: str = "") -> int:
        return self._files.getFileStatus(self._path(name)).getLen()

    def children(self, name: str = "") -> list[str]:
        """Return the sorted names of a directory's immediate children."""
        return sorted(self.each_child(name))

    def each_child(self, name: str = "") -> Iterator[str]:
        """Lazily yield the names of a directory's immediate children, in arbitrary order."""
        entries = self._files.listStatusIterator(self._path(name))
        while entries.hasNext():
            yield entries.next().getPath().getName()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder(self, name: str = "") -> None:
        self._files.mkdirs(self._path(name))

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_name = self.reserve("_draft")
        try:
            stream = self._files.create(self._path(temp_name), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            self.move(temp_name, name)
        finally:
            self.discard(temp_name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Raises ``FileExistsError`` if the destination exists."""
        self._files.mkdirs(self._path(new_name).getParent())
        if self.exists(new_name) or not self._files.rename(
            self._path(name), self._path(new_name)
        ):
            raise FileExistsError(f"{self.root}/{new_name}")

    def reserve(self, prefix: str) -> str:
        """Reserve and return a unique name. Only reserved names can be passed to ``discard``."""
        name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        self._reserved.add(name)
        return name

    def discard(self, name: str) -> None:
        """Recursively delete a path reserved by this instance."""
        if name not in self._reserved:
            raise PermissionError(f"{self.root}/{name} was not made by this run.")
        self._files.delete(self._path(name), True)
