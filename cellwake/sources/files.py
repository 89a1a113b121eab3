"""Directory listings and marker files, using Spark's Hadoop file system configuration."""

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Spark's file streams skip files more than a week older than the newest file. Archived deliveries
# keep their original modification time when moved in, but must still be loaded.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# Long subscriber keys account for most of a feed's size. Parquet's default 1 MB dictionary fills
# up after about 15,000 keys, and Snappy cannot compress the rest.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(32 * 2**20),
    "parquet.block.size": str(32 * 2**20),
}

# Directories allocated by this process. It never deletes anything outside them.
_own_folders: set[str] = set()


class Files:
    """A minimal wrapper around the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def usage(self, folder: str) -> tuple[int, int]:
        """Return the recursive data file count and total size in bytes of a directory."""
        fs, hadoop_path = self._locate(folder)
        summary = fs.getContentSummary(hadoop_path)
        return (
            summary.getFileCount() - self.exists(f"{folder}/_SUCCESS"),
            summary.getLength(),
        )

    def new_folder(self, parent: str, prefix: str) -> str:
        """Allocate a unique path under ``parent`` that this process can later ``discard``."""
        folder = f"{parent}/{prefix}{uuid.uuid4()}"
        _own_folders.add(folder)
        return folder

    def discard(self, folder: str) -> bool:
        """Delete a directory this process allocated with ``new_folder``, or a direct child of one.

        For any other path, delete nothing and return False.
        """
        parent, _, name = folder.rpartition("/")
        if folder not in _own_folders and not (
            parent in _own_folders and name.strip(".")
        ):
            return False
        fs, hadoop_path = self._locate(folder)
        fs.delete(hadoop_path, True)
        _own_folders.discard(folder)
        return True

    def names(self, folder: str, hidden: bool = False) -> list[str]:
        """Return the sorted entry names in a directory.

        As in Spark, names starting with ``_`` or ``.`` are skipped. Set ``hidden`` to include them.
        """
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        # Fetch the listing as a single string to avoid several Py4J calls per entry.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            fs.listStatus(hadoop_path)
        )
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in listing.split("\0") if path)
        return sorted(
            name for name in names if hidden or not name.startswith(("_", "."))
        )

    def walk_names(self, folder: str) -> Iterator[str]:
        """Lazily yield non-hidden entry names in arbitrary order. The directory must exist."""
        fs, hadoop_path = self._locate(folder)
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                yield name

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small file via a temporary path, so readers never see a partial write."""
        folder, name = path.rsplit("/", 1)
        temp_path = f"{folder}/_{name}"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, destination: str) -> None:
        """Move a file, creating the destination's parent directory if needed."""
        fs, hadoop_path = self._locate(destination)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not rename {source} to {destination}")

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
