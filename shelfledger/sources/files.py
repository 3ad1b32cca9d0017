"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Join path components onto a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file, failing if it exists. The file is empty, so it cannot be partially written."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.create(hadoop_path, False).close()


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if it exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_small_file(spark: SparkSession, path: str) -> bytes:
    """Read the entire contents of a small file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_first_bytes(spark: SparkSession, path: str, size: int) -> bytes:
    """Read up to ``size`` bytes from the start of a file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(size))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, failing if the target exists."""
    file_system, source = _get_filesystem_and_path(spark, path)
    _, target = _get_filesystem_and_path(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"Cannot rename {path} to {new_path}")


def qualified(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified, percent-encoded URI."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


class TemporaryFolder:
    """A uniquely named temporary folder, deleted by :meth:`remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self._file_system, self._created = _get_filesystem_and_path(
            spark, join(parent, f"shelfledger_{uuid.uuid4().hex}")
        )
        self._file_system.mkdirs(self._created)
        self._file_system.deleteOnExit(self._created)
        self.path: str = self._file_system.makeQualified(self._created).toString()

    def remove(self) -> None:
        self._file_system.delete(self._created, True)
        self._file_system.cancelDeleteOnExit(self._created)
