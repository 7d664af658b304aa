"""Small-file I/O through the Hadoop FileSystem API, so any cluster path is supported."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its file system scheme and relative segments resolved."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it is missing and return its fully qualified path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Join the paths in the JVM, since fetching each one individually takes several Py4J round trips.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        _get_jvm_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\n")
        .split("\n")
    )


def read_file(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def move_file(spark: SparkSession, source: str, path: str) -> None:
    """Move a fully written file to ``path``, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], hadoop_path
    ):
        raise FileExistsError(f"another writer created {path} first")


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically, without overwriting an existing one."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move_file(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_file(spark, path))


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    create_file(spark, path, json.dumps(content).encode())


class OwnedFolder:
    """A uniquely named folder created and owned by this object.

    The library only deletes from these folders, since they cannot contain pre-existing data.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.spark = spark
        self.name = f"{label}_{uuid.uuid4().hex[:16]}"
        self.path = make_folder(spark, f"{parent}/{self.name}")

    def __truediv__(self, child: str) -> str:
        return f"{self.path}/{child}"

    def remove(self, path: str) -> None:
        """Recursively delete this folder or a path inside it. Raise ``PermissionError`` for any other path."""
        if not f"{qualify_path(self.spark, path)}/".startswith(f"{self.path}/"):
            raise PermissionError(f"{path} is outside {self.path}")
        fs, hadoop_path = _get_fs_and_path(self.spark, path)
        fs.delete(hadoop_path, True)
