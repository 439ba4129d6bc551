"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import json
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or [] if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None."""
    fs, hadoop_path = _resolve(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. Raise FileExistsError if it already exists.

    Concurrent writes are reliably detected only on file systems where rename does not overwrite,
    such as HDFS. Object stores do not guarantee this.
    """
    fs, hadoop_path = _resolve(spark, path)
    _, temp_path = _resolve(spark, f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_record(spark: SparkSession, folder: str) -> dict | None:
    """Return the latest record written to a folder by :func:`write_record`, or None."""
    path = find_last_match(spark, f"{folder}/_records/*.json")
    return json.loads(read_text(spark, path)) if path else None


def write_record(spark: SparkSession, folder: str, record: dict) -> None:
    """Atomically write a small JSON record that supersedes the folder's earlier records."""
    version = len(list_names(spark, f"{folder}/_records")) + 1
    create_file(
        spark, f"{folder}/_records/{version:08d}.json", json.dumps(record).encode()
    )


class TemporaryFolder:
    """A uniquely named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/scratch-{uuid4().hex}"
        self._spark = spark
        self._file_system, self._created = _resolve(spark, self.path)
        self._file_system.mkdirs(self._created)
        self._file_system.deleteOnExit(self._created)

    def hand_over(self, name: str, target: str) -> None:
        """Move a file or subfolder to a permanent path on the same file system."""
        _, source_path = _resolve(self._spark, f"{self.path}/{name}")
        _, target_path = _resolve(self._spark, target)
        self._file_system.mkdirs(target_path.getParent())
        if not self._file_system.rename(source_path, target_path):
            raise OSError(f"Cannot move {name} to {target}")

    def remove(self) -> None:
        self._file_system.delete(self._created, True)
        self._file_system.cancelDeleteOnExit(self._created)
